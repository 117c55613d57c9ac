"""Fingerprints against whole sets of shingles, and rows beside their next ones."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkit.llm import threshold_sketch as ts
from reelkit.llm.next_row import with_next_row
from tests.llm.odd_rows import documents


def invented_text(rng, words):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(words))


def shares(one, other):
    a, b = ({t[i:i + ts.SHINGLE_BYTES] for i in range(len(t) - ts.SHINGLE_BYTES + 1)} for t in (one, other))
    return len(a & b) / len(a), len(a & b) / len(b)


@pytest.mark.parametrize("piece", [1 << 18, 100])
def test_shares_of_very_unequal_texts(monkeypatch, piece):
    monkeypatch.setattr(ts, "PIECE_BYTES", piece)
    rng = random.Random(1)
    errors = []
    for _ in range(40):
        long = invented_text(rng, 4000)
        start = rng.randrange(len(long) - 3000)
        short = long[start:start + 1500] + " " + invented_text(rng, rng.choice((0, 200, 600)))
        got = ts.containment(ts.sketch(long.encode()), ts.sketch(short.encode()))
        errors.append(np.subtract(got, shares(long, short)))
    assert np.abs(np.mean(errors, axis=0)).max() < 0.06 and np.std(errors) < 0.15


def test_merged_sketch_is_that_of_both_texts():
    rng = random.Random(2)
    one, other = invented_text(rng, 5000).encode(), invented_text(rng, 3000).encode()
    both = ts.merged(ts.sketch(one), ts.sketch(other))
    hashes = np.unique(np.r_[ts.shingle_hashes(np.frombuffer(one, np.uint8)), ts.shingle_hashes(np.frombuffer(other, np.uint8))])
    assert np.array_equal(both[1:], hashes[hashes <= both[0]]) and len(both) > 64


def test_pieces_give_the_sketch_of_the_whole(monkeypatch):
    rng = random.Random(3)
    texts = [b"ab" * 500 + invented_text(rng, n).encode() + b"x" * 300 for n in (3, 50, 900)]
    whole = [ts.sketch(t) for t in texts]
    monkeypatch.setattr(ts, "PIECE_BYTES", 64)
    assert all(np.array_equal(ts.sketch(t), w) for t, w in zip(texts, whole))


def test_fingerprints_of_odd_rows(spark):
    docs = documents(spark).withColumn("fingerprint", F.col("text"))
    rows = ts.with_fingerprint(docs).withColumn("like", ts.likeness("fingerprint", "fingerprint")).collect()
    assert len(rows) == 9 and all(r.like == 1 and r.key == "kept" for r in rows)
    prints = {r.text or "": r.fingerprint for r in rows}
    assert len(set(prints.values())) == len(prints) == 7
    assert ts.with_fingerprint(documents(spark, [])).isEmpty()


def test_next_rows_over_many_ranges(spark):
    rng = random.Random(4)
    ids = rng.sample(range(-500, 10**9), 300)
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(7)
    want = dict(zip(sorted(ids), [*sorted(ids)[1:], min(ids)]))
    found = with_next_row(df, "doc_id", ["text"]).collect()
    assert {r.doc_id: r.next.text for r in found} == {i: f"t{n}" for i, n in want.items()} and len(found) == 300


def test_next_rows_of_odd_rows(spark):
    found = with_next_row(documents(spark), "doc_id", ["doc_id", "text"]).collect()
    assert len(found) == 9
    assert sorted((r.doc_id, r.next.doc_id) for r in found if r.doc_id) == [
        (1, 1), (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7), (7, None)]
    assert with_next_row(documents(spark, []), "doc_id", ["text"]).isEmpty()
    one = with_next_row(documents(spark, [(5, "a")]), "doc_id", ["doc_id"]).collect()
    assert [r.next.doc_id for r in one] == [5]
