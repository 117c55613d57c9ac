"""Merges for keyed tables fed in batches: latest posts, latest users, daily post stats.

Each merge is idempotent (a replayed batch changes nothing) and independent of
batch order: the kept row is a maximum under a total order, feed sets are
unions, version counts come from the set of distinct row fingerprints, and
event counts only take events whose id has not been counted before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.functions.text import clean_action
from reelkit.functions.time import utc_day
from reelkit.operators.activity import first_copies
from reelkit.operators.current import POST_TIES, current_posts, latest_by, post_order, user_order


def fingerprint(df: DataFrame) -> Column:
    """A 256-bit digest of a whole row (nulls and NaN included) to count distinct versions."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                       {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)


POST_STATE_COLUMNS = ["fetched_at", "feed", "view_count", *POST_TIES]


def post_batch_state(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest row per id with its sorted feed set, distinct (id, fingerprint)) of one batch; no state without an id."""
    feeds = F.array_sort(F.collect_set("feed")).alias("feeds")
    latest = current_posts(records.where(F.col("id").isNotNull()), POST_STATE_COLUMNS, [feeds])
    prints = records.select("id", fingerprint(records).alias("fp")).distinct()
    return latest, prints


def merge_posts(base: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch's post state into the table (one row per id, at most two inputs per id)."""
    if base is None:
        return batch
    feeds = F.array_sort(F.array_distinct(F.flatten(F.collect_list("feeds")))).alias("feeds")
    return latest_by(base.unionByName(batch), "id", post_order(), POST_STATE_COLUMNS, POST_TIES, [feeds])


def merge_prints(base: DataFrame | None, batch: DataFrame) -> DataFrame:
    return (batch if base is None else base.unionByName(batch)).distinct()


MOMENT_COLUMNS = ["feed", "view_count", *POST_TIES]


def merge_moments(base: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge what posts looked like at each moment, one row per id and fetched_at."""
    if base is None:
        return batch
    return latest_by(base.unionByName(batch), ["id", "fetched_at"], post_order(), MOMENT_COLUMNS, POST_TIES)


USER_STATE_COLUMNS = ["fetched_at", "username", "bio", "follower_count", "share_count", "is_verified"]


def user_batch_state(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest = latest_by(records.select("id", *USER_STATE_COLUMNS), "id", user_order(), USER_STATE_COLUMNS)
    prints = records.select("id", fingerprint(records).alias("fp")).distinct()
    return latest, prints


def merge_users(base: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch if base is None else base.unionByName(batch)
    return latest_by(rows, "id", user_order(), USER_STATE_COLUMNS)


def with_versions(current: DataFrame, prints: DataFrame) -> DataFrame:
    counts = prints.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return current.join(counts, "id")


DAILY_COUNTS = ["views", "likes", "shares", "ratings", "events"]


def new_events(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Events of the batch whose activity id was not counted before (one copy each)."""
    fresh = first_copies(batch, ["post_id", "action", "occurred_at", "received_at"])
    return fresh if seen is None else fresh.join(seen, "activity_id", "left_anti")


def daily_counts(events: DataFrame) -> DataFrame:
    action = clean_action(F.col("action"))
    return (events.groupBy("post_id", utc_day(F.col("occurred_at")).alias("day"))
            .agg(F.count(F.when(action == "view", 1)).alias("views"),
                 F.count(F.when(action == "like", 1)).alias("likes"),
                 F.count(F.when(action == "share", 1)).alias("shares"),
                 F.count(F.when(action == "rating", 1)).alias("ratings"),
                 F.count(F.lit(1)).alias("events")))


def merge_daily(base: DataFrame | None, batch_counts: DataFrame) -> DataFrame:
    """Add a batch's counts to the daily table; days not in the batch stay as they are."""
    rows = batch_counts if base is None else base.unionByName(batch_counts)
    return rows.groupBy("post_id", "day").agg(*[F.sum(c).cast("bigint").alias(c) for c in DAILY_COUNTS])
