"""Stages of the corpus pipeline on odd rows: each keeps what it should, whatever the ids."""

import corpus_pipeline
import pytest

WORDS = [f"{a}{b}" for a in ("ra", "mo", "ti", "ku") for b in ("len", "dar", "sov", "pim", "gat", "bex")]
ONE, TWO, THREE = " ".join(WORDS), " ".join(reversed(WORDS)), " ".join(WORDS[::2] + WORDS[1::2])
ROWS = [(None, ONE), (None, TWO), (None, THREE), (None, ONE), (7, ONE + " more"), (7, TWO + " words"), (7, THREE), (8, None), (8, None),
        (9, ""), (10, None), (11, "short text"), (11, "short text"), (12, "other text")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr(
        "*", "'en' AS lang", "'web' AS source", "CAST(length(text) AS BIGINT) AS n_chars")


def kept(stage, spark, docs, folder):
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, folder).collect()), key=str)


def test_one_of_each_group_of_copies_stays(spark, sf0001, docs):
    found = kept(corpus_pipeline.keep_one_of_near_copies, spark, docs, sf0001)
    rest = [row for row in found if row[1] in (None, "", "short text", "other text")]
    assert rest == sorted([(8, None), (9, ""), (10, None), (11, "short text"), (12, "other text")], key=str)
    first_words = sorted(text.split()[1] for _, text in found if text and len(text) > 20)
    assert first_words == sorted(t.split()[1] for t in (ONE, TWO, THREE))


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.blank_secrets])
def test_clean_documents_stay(spark, sf0001, docs, stage):
    assert kept(stage, spark, docs, sf0001) == sorted(ROWS, key=str)
    assert stage(spark, docs, sf0001).columns == docs.columns
    assert stage(spark, docs.limit(0), sf0001).isEmpty()


def test_packing_takes_every_row(spark, sf0001, docs):
    assert corpus_pipeline.pack(spark, docs, sf0001).count() >= len([text for _, text in ROWS if text])
