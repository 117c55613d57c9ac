"""Sketch-based and sampled jobs against exact brute-force answers."""

import numpy as np
from pyspark.sql import functions as F
from reelkit.plans import activity, profile
from reelkit.plans.common import events


def test_distinct_viewers_within_bounds(spark, sf001):
    got = {r.post_id: r.viewers for r in activity.approx_distinct_viewers(spark, sf001).collect()}
    ev = events(spark, sf001, ["username", "post_id", "action"])
    exact = {r.post_id: r.n for r in ev.where((F.col("action") == "view") & F.col("user_handle").isNotNull())
             .groupBy("post_id").agg(F.countDistinct("user_handle").alias("n")).collect()}
    assert set(got) == set(exact)
    for post, n in exact.items():
        if n <= 100:
            assert got[post] == n
        else:
            assert abs(got[post] - n) <= 0.05 * n


def test_watch_time_quantiles_rank_error(spark, sf001):
    got = {r.client: (r.p50, r.p90, r.p99) for r in activity.watch_time_quantiles(spark, sf001).collect()}
    ev = events(spark, sf001, ["action", "watch_ms", "client"]).where(
        (F.col("action") == "view") & F.col("watch_ms").isNotNull())
    groups = {}
    for r in ev.select("client", "watch_ms").collect():
        groups.setdefault(r.client, []).append(r.watch_ms)
    assert set(got) == set(groups)
    for client, values in groups.items():
        v = np.sort(np.array(values, dtype=float))
        n = len(v)
        for q, est in zip((0.5, 0.9, 0.99), got[client]):
            assert est in set(v)
            lo, hi = np.searchsorted(v, est, "left"), np.searchsorted(v, est, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_posts_meet_support(spark, sf001):
    got = {r.post_id: r.views for r in activity.approx_top_posts(spark, sf001).collect()}
    ev = events(spark, sf001, ["post_id", "action"]).where(F.col("action") == "view")
    total = ev.count()
    exact = {r.post_id: r.n for r in ev.groupBy("post_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for post, n in exact.items():
        if n >= 0.01 * total:
            assert post in got and abs(got[post] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert post not in got


def test_column_profile_matches_arrow_null_counts(spark, sf0001):
    import pyarrow.parquet as pq

    got = {r.column_name: (r.data_type, r.non_null, r.rows) for r in profile.column_profile(spark, sf0001).collect()}
    table = pq.read_table(f"{sf0001}/post_records.parquet")
    assert set(got) == set(table.column_names)
    for c in table.column_names:
        # Arrow counts nulls only, so NaN ratings count as present, as required.
        assert got[c][1] == table.num_rows - table.column(c).null_count
        assert got[c][2] == table.num_rows
    assert got["category"][0].startswith("struct<id:bigint,name:string")
    assert got["fetched_at"][0] == "timestamp" and got["post_summary"][0] == "array<string>"
