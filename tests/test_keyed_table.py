"""Bucketed tables: a batch writes its own buckets only, a broken-off batch leaves the state, appended rows stay put."""

import pytest
from pyspark.sql import functions as F

from reelkit.operators import keyed_table as kt


def _newest(base, batch):
    rows = batch if base is None else base.unionByName(batch)
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def _values(df):
    return {r.id: r.value for r in df.collect()}


def _rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "id long, value long")


def test_small_batch_touches_only_its_buckets(spark, tmp_path):
    table = str(tmp_path / "t")
    kt.upsert(spark, table, 0, spark.range(1000).select("id", F.lit(1).cast("long").alias("value")), _newest, ["id"])
    first = kt.bucket_list(spark, table)
    merged = kt.upsert(spark, table, 1, _rows(spark, (7, 5), (None, 3)), _newest, ["id"])
    assert _values(merged) == {**{i: 1 for i in range(1000)}, 7: 5, None: 3}
    second = kt.bucket_list(spark, table)
    old, = first.folders
    new, = set(second.folders) - {old}
    assert len(second.folders[new]) <= 2
    assert sorted(second.folders[old] + second.folders[new]) == list(range(first.count))


def test_broken_off_batch_leaves_the_old_state_and_can_be_repeated(spark, tmp_path):
    table = str(tmp_path / "t")
    kt.upsert(spark, table, 0, _rows(spark, (1, 1), (2, 1)), _newest, ["id"])

    def fails(base, batch):
        return _newest(base, batch).withColumn("value", F.raise_error(F.lit("lost")).cast("long"))

    with pytest.raises(Exception, match="lost"):
        kt.upsert(spark, table, 1, _rows(spark, (1, 9)), fails, ["id"])
    assert _values(kt.read_version(spark, table)) == {1: 1, 2: 1}
    for _ in range(2):
        kt.upsert(spark, table, 1, _rows(spark, (1, 9)), _newest, ["id"])
        assert _values(kt.read_version(spark, table)) == {1: 9, 2: 1}


def test_appended_rows_are_found_by_key_and_crowded_buckets_joined(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(kt, "MOST_FOLDERS", 2)
    table = str(tmp_path / "t")
    assert kt.read_matching(spark, table, _rows(spark, (1, 0))) is None
    for n in range(5):
        kt.append(spark, table, n, _rows(spark, *[(n * 50 + i, n) for i in range(50)]), ["id"])
    assert _values(kt.read_version(spark, table)) == {i: i // 50 for i in range(250)}
    assert kt.read_version(spark, table).count() == 250
    held = kt.bucket_list(spark, table)
    assert max(sum(b in buckets for buckets in held.folders.values()) for b in range(held.count)) <= 2
    near = _values(kt.read_matching(spark, table, _rows(spark, (120, 0))))
    assert near[120] == 2 and len(near) < 250


def test_empty_batches_and_snapshots_of_whole_tables(spark, tmp_path):
    table = str(tmp_path / "t")
    none = _rows(spark, (1, 1)).where("false")
    assert kt.upsert(spark, table, 0, none, _newest, ["id"]).count() == 0
    assert _values(kt.upsert(spark, table, 1, _rows(spark, (1, 4)), _newest, ["id"])) == {1: 4}
    assert _values(kt.upsert(spark, table, 2, none, _newest, ["id"])) == {1: 4}
    # A table that was written whole before gets its buckets with the next batch.
    whole = str(tmp_path / "whole")
    kt.replace(whole, _rows(spark, (1, 1), (2, 2)))
    assert _values(kt.upsert(spark, whole, 1, _rows(spark, (2, 3)), _newest, ["id"])) == {1: 1, 2: 3}
