"""Score texts for toxicity with a weighted finite-state grammar over their clauses.

Small transducers mark what a clause does with an insult or a threat: aim it at
somebody, deny it or report it as someone's speech. Composed, they read each clause
that holds such a word once and return its marks. The insults are word stems learnt
from labelled texts; a logistic model weighs the marks.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

LABELLED_TEXTS = 12_000  # most labelled texts that a grammar is learnt from
LEAST_TEXTS, LEAST_RATIO = 8, 2.0  # toxic texts that a stem needs, and its log ratio of rates
STEM_LETTERS = range(3, 13)
CLAUSE_LETTERS = 200  # context that is read on each side of a word

# Words by their part in a clause, in English, German, French and Spanish.
TARGETS = "you your you're u he she they him her them du dich dir ihr euch sie tu te toi vous eres tú usted ustedes".split()
NEGATIONS = "not no never isn't aren't wasn't don't nobody nicht kein keine nie pas jamais aucun nunca ningún".split()
REPORTS = "said says called calls wrote quoted claimed sagte nannte schrieb dit disait appelé dijo llamó escribió".split()
THREATS = ["kill you", "hurt you", "beat you", "shoot you", "burn you", "find you", "töte dich", "te tuer", "te mato"]
INSULTS = ["idiot", "moron", "stupid", "scum", "worthless", "pathetic", "arschloch", "connard", "imbécil"]

# Mark sums of a text: bare, aimed, denied or reported; then the marks for each 100 words, and a constant.
FEATURES = ("bare", "aimed", "softened", "dense", "constant")
PRIOR_WEIGHTS = np.array([1.0, 1.5, 0.3, 1.0, -3.5])


@dataclass
class ToxicityGrammar:
    """Weights of the stems (arcs that read an insult) and of the marks."""

    stems: dict[str, float]
    weights: np.ndarray


def _distance_transducer(trigger: str, reach: int) -> dict:
    """States count down from ``reach`` after a trigger; a charged word read above 0 is marked."""
    arcs = {}
    for state, symbol in itertools.product(range(reach + 1), "tnrxo"):
        following = reach if symbol == trigger else max(0, state - 1)
        arcs[state, symbol] = (following, symbol == "x" and state > 0)
    return arcs


def compose(*transducers: dict) -> dict:
    """One transducer that runs all of them at once; it returns their marks as a tuple."""
    states = [sorted({state for state, _ in arcs}) for arcs in transducers]
    table = {}
    for state in itertools.product(*states):
        for symbol in "tnrxo":
            steps = [arcs[own, symbol] for arcs, own in zip(transducers, state)]
            table[state, symbol] = (tuple(s[0] for s in steps), tuple(s[1] for s in steps))
    return table


CLAUSE_GRAMMAR = compose(_distance_transducer("t", 8), _distance_transducer("n", 3), _distance_transducer("r", 8))
SYMBOLS = dict.fromkeys(TARGETS, "t") | dict.fromkeys(NEGATIONS, "n") | dict.fromkeys(REPORTS, "r")
CLAUSE_END = re.compile(r"[.!?;\n]")


def _charged_words(stems: dict[str, float]) -> re.Pattern:
    stem = "|".join(map(re.escape, sorted(stems, key=len, reverse=True)))
    return re.compile(rf"(?<!\w)(?:({'|'.join(THREATS)})(?!\w)|({stem})\w*)")


def mark_sums(text: str | None, grammar: ToxicityGrammar, charged: re.Pattern) -> list[float]:
    """FEATURES of a text: the stem weights by what their clauses do with them."""
    text = (text or "").lower()
    sums = [0.0, 0.0, 0.0]
    for found in charged.finditer(text):
        before = CLAUSE_END.split(text[max(0, found.start() - CLAUSE_LETTERS):found.start()])[-1]
        after = CLAUSE_END.split(text[found.end():found.end() + CLAUSE_LETTERS], maxsplit=1)[0]
        state = (0, 0, 0)
        for word in before.split():
            state, _ = CLAUSE_GRAMMAR[state, SYMBOLS.get(word.strip(",:\"'()"), "o")]
        _, (aimed, denied, reported) = CLAUSE_GRAMMAR[state, "x"]
        aimed = aimed or found[1] is not None or any(SYMBOLS.get(w) == "t" for w in after.split()[:3])
        weight = 3.0 if found[1] else grammar.stems[found[2]]
        sums[2 if denied or reported else 1 if aimed else 0] += weight / 3
    words = 1 + text.count(" ") + text.count("\n")
    return [*np.log1p(sums), float(np.log1p(100 * sum(sums) / (words + 20))), 1.0]


def _learn_stems(texts: DataFrame) -> dict[str, float]:
    """Word beginnings that are far more frequent in toxic texts, with their log ratio.

    A stem grows by a letter as long as nearly all its toxic uses share that letter.
    """
    words = (texts.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    total = words.agg(F.sum("toxic"), F.sum("clean")).first()
    beginnings = F.transform(F.sequence(F.lit(STEM_LETTERS.start), F.least(F.length("word"), F.lit(STEM_LETTERS.stop - 1))),
                             lambda n: F.substring(F.col("word"), F.lit(1), n))
    counted = (words.where(F.length("word") >= STEM_LETTERS.start).select("toxic", "clean", F.explode(beginnings).alias("stem"))
               .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where(F.col("toxic") >= LEAST_TEXTS))
    ratio = F.log((F.col("toxic") + 0.5) / F.lit((total[0] or 0) + 1)) - F.log(
        (F.col("clean") + 0.5) / F.lit((total[1] or 0) + 1))
    found = {r["stem"]: r for r in counted.withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO).collect()}
    stems: dict[str, float] = {}
    for stem in sorted(found, key=len):
        if any(stem.startswith(shorter) for shorter in stems):
            continue
        while longer := [s for s in found if s[:-1] == stem and found[s]["toxic"] >= 0.9 * found[stem]["toxic"]]:
            stem = longer[0]
        stems[stem] = min(float(found[stem]["ratio"]), 6.0)
    return stems


def _fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic weights near PRIOR_WEIGHTS, by Newton steps."""
    weights = PRIOR_WEIGHTS.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - p) - 0.5 * (weights - PRIOR_WEIGHTS)
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.5 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit_toxicity_grammar(texts: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         label_column: str = "toxic", most_texts: int = LABELLED_TEXTS) -> ToxicityGrammar:
    """Learn stems and weights from at most ``most_texts`` labelled texts, picked by a hash of their id.

    Labels that are null or have no text are left out. Without toxic examples the grammar keeps
    the insults and weights it starts with.
    """
    picked = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(most_texts))
    known = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = known.join(F.broadcast(picked), "id").where("text is not null").select("text", "toxic").cache()
    stems = dict.fromkeys(INSULTS, 3.0) | _learn_stems(sample)
    start = ToxicityGrammar(stems, PRIOR_WEIGHTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        charged = _charged_words(stems)
        for batch in batches:
            rows = [mark_sums(text, start, charged) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("toxic")], ["x", "toxic"])

    rows = sample.mapInArrow(measure, "x array<double>, toxic int").collect()
    sample.unpersist()
    if any(r["toxic"] for r in rows):
        start.weights = _fit_weights(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows], float))
    return start


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``docs``; null and empty texts get the score of a text without marks.

    An existing column of that name is replaced.
    """
    schema = docs.drop("toxicity").withColumn("toxicity", F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        charged = _charged_words(grammar.stems)
        for batch in batches:
            sums = [mark_sums(text.as_py(), grammar, charged) for text in batch.column(text_column)]
            logits = np.array(sums, float).reshape(-1, len(FEATURES)) @ grammar.weights
            scores = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return docs.drop("toxicity").mapInArrow(score, schema)
