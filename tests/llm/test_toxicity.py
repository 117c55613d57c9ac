"""Toxicity on made-up texts with invented insults, and on labels kept apart."""

import random

from pyspark.sql import functions as F

from reelkit.llm.toxicity import CLAUSE_GRAMMAR, fit_toxicity_grammar, score_toxicity
from tests.llm.odd_rows import assert_kept, documents


def test_clause_grammar_marks_what_happens_to_an_insult():
    def marks(symbols):
        state = (0, 0, 0)
        for symbol in symbols:
            state, found = CLAUSE_GRAMMAR[state, symbol]
        return found
    assert marks("tox") == (True, False, False)
    assert marks("tonox") == (True, True, False)
    assert marks("rooox") == (False, False, True)
    assert marks("nooox") == (False, False, False)


def test_learns_invented_insults_with_varied_endings(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(("lo", "mi", "ra", "tu", "ne", "sa"), k=rng.randint(1, 4)))
    rows = []
    for number in range(400):
        words = [word() for _ in range(60)]
        if number % 4 == 0:
            for _ in range(4):
                words[rng.randrange(60)] = "grobzak" + word()
        rows.append((number, " ".join(words), int(number % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    grammar = fit_toxicity_grammar(docs.drop("toxic"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    right = score_toxicity(docs, grammar).where(((F.col("toxicity") >= 0.5).cast("int") == F.col("toxic")) & (F.col("doc_id") >= 300))
    assert right.count() >= 98


def test_odd_rows_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    grammar = fit_toxicity_grammar(documents(spark), labels)
    scored = score_toxicity(documents(spark), grammar)
    assert_kept(documents(spark), scored)
    assert scored.where("toxicity is null or toxicity not between 0 and 1 or toxicity >= 0.5").isEmpty()
    assert score_toxicity(documents(spark, []), grammar).isEmpty()
