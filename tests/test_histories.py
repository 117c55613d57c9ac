"""What was known before each row, post versions and fair ratings, against plain calculations."""

import datetime
import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkit.operators import history
from reelkit.operators import upserts as up
from reelkit.operators.current import post_states
from reelkit.operators.fair_ratings import fair_ratings
from reelkit.plans import upserts
from reelkit.plans.training import view_examples
from reelkit.sources.tables import read_table
from tests.conftest import data_root

START = datetime.datetime(2026, 3, 1)


def _moment(minutes):
    return START + datetime.timedelta(minutes=minutes)


@pytest.mark.parametrize("minutes", [7, 100_000])
def test_counts_and_states_before_each_row(spark, minutes):
    rng = random.Random(minutes)
    rows = [(i, rng.choice("aaab"), rng.randrange(60)) for i in range(150)]
    states = [(key, at, f"{key}{at}") for key in "ac" for at in rng.sample(range(60), 9)]
    frame = spark.createDataFrame([(i, k, _moment(at)) for i, k, at in rows], "n int, key string, at timestamp")
    known = spark.createDataFrame([(k, _moment(at), s) for k, at, s in states], "key string, at timestamp, state string")
    counted = history.count_earlier(frame, ["key"], "at", "earlier", minutes)
    got = {r["n"]: (r["earlier"], r["state"]) for r in history.latest_state(counted, known, "key", "at", "state", minutes).collect()}
    for n, key, at in rows:
        before = [s for s in states if s[0] == key and s[1] <= at]
        assert got[n] == (sum(k == key and other < at for _, k, other in rows), max(before, key=lambda s: s[1])[2] if before else None)
    assert len(got) == len(rows)


def test_happens_within_includes_both_ends(spark):
    day = 24 * 60
    rows = spark.createDataFrame([(i, "u", _moment(at)) for i, at in enumerate([0, 1, 5 * day, 12 * day + 1])], "n int, key string, at timestamp")
    likes = spark.createDataFrame([("u", _moment(7 * day)), ("u", _moment(7 * day)), ("u", _moment(12 * day)), ("v", _moment(13 * day))],
                                  "key string, at timestamp")
    got = {r["n"]: r["liked"] for r in history.happens_within(rows, likes, ["key"], "at", 7, "liked").collect()}
    assert got == {0: True, 1: True, 2: True, 3: False}


def test_counts_are_left_out_where_nobody_reads_them(spark):
    rows = spark.createDataFrame([("a", "b", START)], "one string, other string, at timestamp")
    twice = history.count_earlier(history.count_earlier(rows, ["one"], "at", "first"), ["other"], "at", "second")
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join ") for df in (twice, twice.select("second"))]
    assert joins == [2, 1]


def test_examples_of_odd_events(spark):
    log = spark.createDataFrame(
        [(1, "u", 1, "view", _moment(5)), (2, "u", 1, "view", _moment(5)), (3, "u", None, "view", _moment(6)), (4, "u", 2, "view", _moment(7)),
         (5, "u", 1, "like", _moment(8)), (6, "u", 2, "view", _moment(9)), (7, "u", 1, "view", _moment(9)), (8, None, 1, "view", _moment(1)),
         (9, "v", 1, "view", None), (10, "v", None, "like", None)],
        "activity_id long, user_handle string, post_id long, action string, occurred_at timestamp")
    records = spark.read.parquet(f"{data_root()}/sf0.001/post_records.parquet").limit(1)
    known = {"id": F.lit(1).cast("long"), "fetched_at": F.lit(_moment(5)), "category": F.col("category").withField("name", F.lit("art"))}
    unnamed = {"id": F.lit(2).cast("long"), "fetched_at": F.lit(_moment(0)), "category": F.lit(None).cast(records.schema["category"].dataType)}
    timeless = {"id": F.lit(2).cast("long"), "fetched_at": F.lit(None).cast("timestamp")}
    records = records.withColumns(known).union(records.withColumns(known)).union(records.withColumns(unnamed)).union(records.withColumns(timeless))
    got = {r["activity_id"]: (r["category_name"], r["user_events"], r["post_events"], r["category_views"], r["liked"])
           for r in view_examples(log, records).collect()}
    assert got == {1: ("art", 0, 0, 0, True), 2: ("art", 0, 0, 0, True), 4: (None, 3, 0, 0, False),
                   6: (None, 5, 1, 0, False), 7: ("art", 5, 3, 2, False)}


@pytest.mark.parametrize("minutes", [3, 100_000])
def test_versions_are_runs_of_equal_states(spark, minutes):
    values = [None, None, 1.0, math.nan, math.nan, 1.0, None, 2.0, 2.0]
    rows = spark.createDataFrame([("p", _moment(i), (v,)) for i, v in enumerate(values)], "key string, at timestamp, state struct<v:double>")
    got = sorted((r["version"], r["valid_from"], r["valid_to"], str(r["state"]["v"])) for r in history.versions(rows, "key", "at", minutes).collect())
    starts = [(0, "None"), (2, "1.0"), (3, "nan"), (5, "1.0"), (6, "None"), (7, "2.0")]
    ends = [_moment(at) for at, _ in starts[1:]] + [None]
    assert got == [(n, _moment(at), end, v) for n, ((at, v), end) in enumerate(zip(starts, ends), 1)]


def test_versions_of_crowded_and_other_keys(spark):
    # Key 0 has most of the rows; the states of all keys change in turns of three.
    moments = [(0, i) for i in range(1500)] + [(key, i) for key in range(1, 301) for i in range(2)] + [(None, 0)]
    rows = spark.createDataFrame([(k, _moment(i), (i // 3 % 2,)) for k, i in moments] + [(1, None, (7,))], "key long, at timestamp, state struct<v:int>")
    assert sorted(history.crowded_keys(rows, "key")) == [0, 1]
    got = history.versions(rows, "key", "at", 7)
    found = {(r["key"], r["version"]): (r["valid_from"], r["valid_to"], r["state"]["v"]) for r in got.collect()}
    assert found == {(0, n + 1): (_moment(3 * n), _moment(3 * n + 3) if n < 499 else None, n % 2) for n in range(500)} | {
        (key, 1): (_moment(0), None, 0) for key in range(1, 301)}


def test_merged_moments_are_shuffled_once_for_their_buckets(spark, odd):
    records = read_table(spark, odd, "post_records")
    states = post_states(records, up.MOMENT_COLUMNS)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = up.merge_moments(states, states).repartition(buckets, "id", "fetched_at")
    written.collect()
    final = written._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "REPARTITION_BY_NUM" not in final


def test_history_in_any_batch_order_and_replayed(spark, odd):
    batches = [batch for _, batch in upserts.month_batches(read_table(spark, odd, "post_records"), "fetched_at")]
    found = []
    for order in (batches, [*reversed(batches), batches[0]]):
        table = tempfile.mkdtemp(prefix="history-")
        for number, batch in enumerate(order):
            upserts.upsert_history(spark, table, number, batch)
        found.append(sorted(map(str, upserts.read_history(spark, table).collect())))
    assert found[0] == found[1] and found[0]


def test_fair_ratings_solve_the_whole_system(spark):
    rng = random.Random(5)
    rows = [(f"u{rng.choice((0, 0, rng.randrange(40)))}", rng.choice((1, 1, rng.randrange(25))), float(rng.randrange(101))) for _ in range(600)]
    users, posts = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(users) + len(posts)))
    for i, (user, post, _) in enumerate(rows):
        design[i, users.index(user)] = design[i, len(users) + posts.index(post)] = 1
    given = np.array([r[2] for r in rows])
    offsets = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (given - given.mean()))
    frame = spark.createDataFrame(rows, "user_handle string, post_id long, rating double")
    got = {r["post_id"]: r for r in fair_ratings(frame).collect()}
    assert sorted(got) == posts
    for n, post in enumerate(posts):
        own = given[[r[1] == post for r in rows]]
        assert got[post]["ratings"] == len(own) and math.isclose(got[post]["raw_mean"], own.mean())
        assert math.isclose(got[post]["fair_rating"], given.mean() + offsets[len(users) + n], rel_tol=1e-7)
    assert fair_ratings(frame.where(F.lit(False))).count() == 0
