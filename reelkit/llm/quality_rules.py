"""Judge text quality by an ordered list of threshold rules learnt from labelled statistics.

Sequential covering grows one conjunction at a time that singles out poor texts, prunes it
on rows kept aside, and goes on with what it doesn't cover. The rules become one SQL
conditional expression over statistics that Spark computes with its own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LABELLED_TEXTS = 12_000  # most labelled texts that rules are learnt from
LEAST_PRECISION = 0.8  # of a rule, on the rows that pruned it
MOST_CONDITIONS, MOST_RULES = 3, 12
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that the text has twice or more."""
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                                                   i.alias("at")))

    def covered(ordered: Column) -> Column:
        same = lambda x, i: x["hash"].eqNullSafe(F.get(ordered, i)["hash"])
        repeated = F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))
        return _let(F.sort_array(F.transform(repeated, lambda x: x["at"])), lambda starts: F.aggregate(
            F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, new: total + new))

    return _let(F.sort_array(windows), covered)


def text_statistics(text: Column) -> Column:
    """A struct of the COUNTS of a text; null counts as empty.

    Words are runs of characters other than space, tab and line breaks. n_dup_lines counts lines
    with a word that equal an earlier line; n_marks counts exclamation and question marks.
    """
    text = F.coalesce(text, F.lit(""))
    without = lambda characters: F.length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WORD_BREAKS, "")) > 0)
    words = F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")
    line_counts = _let(lines, lambda own: F.struct(F.size(own).alias("n"), F.size(F.array_distinct(own)).alias("distinct")))
    word_counts = _let(words, lambda own: F.struct(F.size(own).alias("n"), _repeated_words(own).alias("repeated")))
    return _let(F.struct(line_counts.alias("lines"), word_counts.alias("words")), lambda x: F.struct(*[
        value.cast("long").alias(name) for name, value in zip(COUNTS, (
            x["words"]["n"], without(WORD_BREAKS), F.length(text) - without(SYMBOLS),
            x["lines"]["n"] - x["lines"]["distinct"], x["words"]["repeated"],
            F.length(text) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.length(text) - without("!?"), x["lines"]["n"]))]))


def features(counts: Column) -> dict[str, Column]:
    """What rules may compare with a threshold; a text without words has 0 for every share."""
    words = F.greatest(counts["n_words"], F.lit(1))
    return {
        "words": counts["n_words"].cast("double"),
        "word_length": counts["word_chars"] / words,
        "symbols_per_word": counts["n_symbols"] / words,
        "repeated_lines": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeated_words": counts["n_repeat_words"] / words,
        "capitals_per_word": counts["n_capitals"] / words,
        "marks_per_word": counts["n_marks"] / words,
        "words_per_line": counts["n_words"] / F.greatest(counts["n_lines"], F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, columns: dict) -> np.ndarray | Column:
        value = columns[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


def _covered(rule: list[Condition], columns: dict[str, np.ndarray], n: int) -> np.ndarray:
    rows = np.ones(n, bool)
    for condition in rule:
        rows &= condition.holds(columns)
    return rows


def _grow(columns: dict[str, np.ndarray], poor: np.ndarray) -> list[Condition]:
    """Add the condition with the highest information gain until the rule covers poor texts only."""
    rule, rows = [], np.ones(len(poor), bool)
    while len(rule) < MOST_CONDITIONS and (~poor & rows).any():
        p, n = (poor & rows).sum(), rows.sum()
        best_gain, best = 0.0, None
        for name, values in columns.items():
            steps = np.linspace(0, 1, 33)
            for threshold in np.unique([np.quantile(values[rows & own], steps) for own in (poor, ~poor)]):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    inside = rows & condition.holds(columns)
                    p1, n1 = (poor & inside).sum(), inside.sum()
                    gain = p1 * (math.log2(p1 / n1) - math.log2(p / n)) if p1 else 0.0
                    if gain > best_gain:
                        best_gain, best = gain, condition
        if best is None:
            break
        rule.append(best)
        rows &= best.holds(columns)
    return rule


def learn_rules(columns: dict[str, np.ndarray], poor: np.ndarray) -> list[list[Condition]]:
    """An ordered list of conjunctions that cover poor texts; two thirds of the rows grow rules, the rest prunes them."""
    rules = []
    aside = np.arange(len(poor)) % 3 == 2
    left = np.ones(len(poor), bool)
    while len(rules) < MOST_RULES and (poor & left & ~aside).sum() >= 5:
        growing, pruning = left & ~aside, left & aside
        rule = _grow({k: v[growing] for k, v in columns.items()}, poor[growing])

        def worth(part: list[Condition]) -> float:
            rows = _covered(part, columns, len(poor)) & pruning
            return ((poor & rows).sum() - (~poor & rows).sum()) / max(1, rows.sum())

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=[])
        rows = _covered(rule, columns, len(poor)) & left
        if not rule or (poor & rows).sum() < LEAST_PRECISION * rows.sum() or worth(rule) < 2 * LEAST_PRECISION - 1:
            break
        rules.append(rule)
        left &= ~rows
    return rules


def fit_quality_rules(texts: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "quality", most_texts: int = LABELLED_TEXTS) -> list[list[Condition]]:
    """Learn rules from at most ``most_texts`` labelled texts (1 good, 0 poor), picked by a hash of their id.

    Null labels are left out. Without poor examples the list is empty and no text is rejected.
    """
    picked = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.min(label_column).alias("quality"))
              .orderBy(F.xxhash64("id"), "id").limit(most_texts))
    known = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = (known.join(F.broadcast(picked), "id")
              .select("id", "quality", text_statistics(F.col("text")).alias("counts")))
    named = features(F.col("counts"))
    rows = counts.select("id", "quality", *[value.alias(name) for name, value in named.items()]).collect()
    rows.sort(key=lambda r: (r["id"] * 2654435761 % 4294967296, r["words"]))
    return learn_rules({name: np.array([r[name] for r in rows], float) for name in named},
                       np.array([r["quality"] == 0 for r in rows], bool))


def rejected_by(rules: list[list[Condition]], counts: Column) -> Column:
    """The number of the first rule that holds, from 1, or null if none does."""
    columns = features(counts)
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.holds(columns)
        verdict = F.when(holds, number).otherwise(verdict)
    return verdict
