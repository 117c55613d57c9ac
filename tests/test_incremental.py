"""Upserts and streaming jobs: batch order, replays and restarts do not change results."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelkit.operators import keyed_table as kt
from reelkit.operators import upserts as up
from reelkit.plans import upserts
from reelkit.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_posts_any_batch_order_and_replay(spark, sf0001):
    records = read_table(spark, sf0001, "post_records")
    batches = upserts.month_batches(records, "fetched_at")
    forward = tempfile.mkdtemp(prefix="posts-")
    for bid, b in batches:
        upserts.upsert_posts(spark, forward, bid, b)
    expected = _rows(upserts.read_current_posts(spark, forward))
    backward = tempfile.mkdtemp(prefix="posts-")
    for bid, (_, b) in enumerate(reversed(batches)):
        upserts.upsert_posts(spark, backward, bid, b)
    # Replaying the last batch as a new version changes nothing.
    upserts.upsert_posts(spark, backward, len(batches), batches[0][1])
    assert _rows(upserts.read_current_posts(spark, backward)) == expected


def test_post_states_of_a_batch_take_one_scan(spark, odd):
    records = read_table(spark, odd, "post_records")
    records = records.union(records.limit(5).withColumn("id", F.lit(None).cast("long")))
    state, _ = up.post_batch_state(records)
    plans = [up.merge_posts(base, state)._jdf.queryExecution().optimizedPlan().toString() for base in (None, state)]
    assert [plan.count("Join ") for plan in plans] == [0, 0]
    expected = records.where("id IS NOT NULL").groupBy("id").agg(F.array_sort(F.collect_set("feed")).alias("feeds"))
    for base in (None, state):
        assert _rows(up.merge_posts(base, state).select("id", "feeds")) == _rows(expected)


def test_daily_stats_replay_changes_nothing(spark, sf0001):
    activity = read_table(spark, sf0001, "post_activity")
    table = tempfile.mkdtemp(prefix="daily-")
    batches = upserts.month_batches(activity, "received_at")
    for bid, b in batches:
        upserts.upsert_daily(spark, table, bid, b)
    once = _rows(kt.read_version(spark, f"{table}/daily"))
    upserts.upsert_daily(spark, table, len(batches), batches[1][1])
    assert _rows(kt.read_version(spark, f"{table}/daily")) == once


def _split_activity(spark, folder, parts=4):
    """Copy the activity table into `parts` files ordered by arrival, for a file stream."""
    src = tempfile.mkdtemp(prefix="activity-src-")
    act = read_table(spark, folder, "post_activity")
    # A small test table: one global ordering is fine here.
    ranked = act.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "activity_id")))
    files = []
    for p in range(1, parts + 1):
        path = os.path.join(src, f"part-{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return files
