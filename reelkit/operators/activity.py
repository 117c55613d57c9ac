"""Cleaning and reporting over the activity log.

Every report starts from :func:`clean_events`: one copy per ``activity_id``
(the copy received first), action names trimmed and lower-cased, and a
normalised handle. The dedup is an aggregation with map-side combining; a
hot post or viewer does not matter because the grouping key is the event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.functions.text import clean_action, normalize_handle
from reelkit.functions.time import utc_day

ACTIVITY_COLUMNS = ["activity_id", "user_id", "username", "post_id", "action", "rating",
                    "watch_ms", "client", "occurred_at", "received_at"]


# Fields that decide between copies of an event received at the same instant.
COPY_TIES = ["user_id", "username", "post_id", "action", "rating", "watch_ms", "client", "occurred_at"]


def first_copies(activity: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per activity_id: the copy with the earliest received_at.

    Of copies received at the same instant, the first by :data:`COPY_TIES` counts, ascending with null first.
    """
    cols = [c for c in dict.fromkeys([*(columns or ACTIVITY_COLUMNS), "received_at"]) if c != "activity_id"]
    picked = activity.groupBy("activity_id").agg(F.min(F.struct("received_at", *COPY_TIES)).alias("_r"))
    return picked.select("activity_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def clean_events(activity: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated events with cleaned ``action`` and a ``user_handle`` column.

    ``user_handle`` is the normalised username, null when the username is
    null or empty after trimming.
    """
    cols = columns or ACTIVITY_COLUMNS
    base = [c for c in dict.fromkeys([*cols, "action", "received_at"]) if c in ACTIVITY_COLUMNS]
    events = first_copies(activity, base)
    handle = normalize_handle(F.col("username")) if "username" in base else F.lit(None).cast("string")
    return (events.withColumn("action", clean_action(F.col("action")))
            .withColumn("user_handle", F.when(handle != "", handle)))


def interaction_matrix(events: DataFrame) -> DataFrame:
    """Sparse user-by-post matrix: number of events per (handle, post).

    Events without a handle are dropped; absent cells are zero.
    """
    return (events.where(F.col("user_handle").isNotNull())
            .groupBy("user_handle", "post_id")
            .agg(F.count(F.lit(1)).cast("double").alias("value")))


def known_handles(activity: DataFrame) -> DataFrame:
    """Distinct non-empty normalised handles that occur in the activity log."""
    handle = normalize_handle(F.col("username"))
    return (activity.select(handle.alias("user_handle"))
            .where(F.col("user_handle").isNotNull() & (F.col("user_handle") != ""))
            .distinct())


def flag_known(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Requests with ``normalized_username`` and ``is_known``.

    The membership test is a left outer join to the distinct handle set,
    which has at most one row per handle, so request rows are not multiplied.
    Requests without a handle are never known and stay out of the join, where
    they would all meet in one task.
    """
    req = requests.withColumn("normalized_username", normalize_handle(F.col("username")))
    has_handle = F.coalesce(F.col("normalized_username") != "", F.lit(False))
    marks = known.select(F.col("user_handle").alias("normalized_username"), F.lit(True).alias("_k"))
    joined = req.where(has_handle).join(marks, "normalized_username", "left")
    flagged = joined.withColumn("is_known", F.coalesce(F.col("_k"), F.lit(False))).drop("_k")
    return flagged.unionByName(req.where(~has_handle).withColumn("is_known", F.lit(False)))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day of occurred_at: all events and distinct non-empty handles."""
    return (events.groupBy(utc_day(F.col("occurred_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("user_handle").alias("active_users")))


def late_event_report(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of arrival: events, late events and the largest delay in seconds."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("occurred_at")
    return (events.groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(delay_us > F.lit(late_after_seconds * 1_000_000), 1)).alias("late_events"),
                 # Truncate toward zero: fractions of a second are dropped.
                 F.max(delay_us).alias("_max_us"))
            .withColumn("max_delay_seconds",
                        (F.when(F.col("_max_us") >= 0, F.floor(F.col("_max_us") / 1_000_000))
                         .otherwise(F.ceil(F.col("_max_us") / 1_000_000))).cast("bigint"))
            .drop("_max_us"))


def user_sessions(events: DataFrame, gap_minutes: int = 30, bucket_hours: int = 6) -> DataFrame:
    """Sessions of each handle: a new session starts after a gap of more than ``gap_minutes``.

    A heavy user may hold a large share of all events, so no step orders all
    of one user's events in one task:

    1. Events are ordered inside (handle, time bucket) windows only.
    2. A small table with one row per (handle, bucket) carries the last event
       time of the previous non-empty bucket, which decides whether a bucket's
       first event starts a session, and the latest session start before the
       bucket, for buckets that continue an earlier session.
    3. Each event is labelled with the start time of its session, and the
       sessions are a grouped aggregation on (handle, session start), which
       combines map-side.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    bucket_us = bucket_hours * 3_600 * 1_000_000
    ev = (events.where(F.col("user_handle").isNotNull())
          .select("user_handle", "occurred_at", "post_id", "activity_id",
                  F.unix_micros("occurred_at").alias("t"))
          .withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_us))))
    in_bucket = Window.partitionBy("user_handle", "bucket").orderBy("t", "activity_id")
    ev = ev.withColumn("prev_t", F.lag("t").over(in_bucket))
    # Per (handle, bucket): first and last event, and the last session start
    # that begins inside the bucket (first event excluded, decided below).
    inner_start = F.when(F.col("prev_t").isNotNull() & (F.col("t") - F.col("prev_t") > gap_us), F.col("t"))
    buckets = ev.groupBy("user_handle", "bucket").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.max(inner_start).alias("last_inner_start"))
    per_user = Window.partitionBy("user_handle").orderBy("bucket")
    buckets = buckets.withColumn("before_t", F.lag("last_t").over(per_user))
    first_starts = F.col("before_t").isNull() | (F.col("first_t") - F.col("before_t") > gap_us)
    buckets = buckets.withColumn(
        "last_start", F.greatest(F.when(first_starts, F.col("first_t")), F.col("last_inner_start")))
    # The latest session start strictly before each bucket.
    buckets = buckets.withColumn(
        "carry_start", F.max("last_start").over(per_user.rowsBetween(Window.unboundedPreceding, -1)))
    labelled = ev.join(buckets.select("user_handle", "bucket", "before_t", "carry_start"), ["user_handle", "bucket"])
    starts_here = F.when(
        (F.col("prev_t").isNull() & (F.col("before_t").isNull() | (F.col("t") - F.col("before_t") > gap_us)))
        | (F.col("prev_t").isNotNull() & (F.col("t") - F.col("prev_t") > gap_us)), F.col("t"))
    running = F.max(starts_here).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    labelled = labelled.withColumn("session", F.coalesce(running, F.col("carry_start")))
    return (labelled.groupBy("user_handle", "session")
            .agg(F.min("occurred_at").alias("session_start"), F.max("occurred_at").alias("session_end"),
                 F.count(F.lit(1)).alias("events"), F.countDistinct("post_id").alias("posts"))
            .drop("session"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    """Per non-empty handle: events, posts touched, views, likes, first/last activity, user ids."""
    return (events.where(F.col("user_handle").isNotNull())
            .groupBy("user_handle")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("post_id").alias("posts"),
                 F.count(F.when(F.col("action") == "view", 1)).alias("views"),
                 F.count(F.when(F.col("action") == "like", 1)).alias("likes"),
                 F.min("occurred_at").alias("first_seen"),
                 F.max("occurred_at").alias("last_seen"),
                 F.countDistinct("user_id").alias("user_ids")))


def exit_rate(events: DataFrame, min_views: int = 100) -> DataFrame:
    """Per post with at least ``min_views`` view events: views, exits and their ratio."""
    counts = (events.groupBy("post_id")
              .agg(F.count(F.when(F.col("action") == "view", 1)).alias("views"),
                   F.count(F.when(F.col("action") == "exit", 1)).alias("exits")))
    return (counts.where(F.col("views") >= min_views)
            .withColumn("exit_rate", F.col("exits") / F.col("views")))


TRENDING_ACTIONS = ("view", "like", "inspire", "share", "rating")


def trending_scores(events: DataFrame, reference_time: str, half_life_hours: float = 24.0) -> DataFrame:
    """Per post: sum of 0.5 ** (hours before ``reference_time`` / half life) over counted events."""
    ref_us = F.unix_micros(F.lit(reference_time).cast("timestamp"))
    hours = (ref_us - F.unix_micros("occurred_at")) / F.lit(3_600_000_000.0)
    weight = F.when(hours <= 0, F.lit(1.0)).otherwise(F.pow(F.lit(0.5), hours / F.lit(half_life_hours)))
    return (events.where(F.col("action").isin(*TRENDING_ACTIONS))
            .groupBy("post_id").agg(F.sum(weight).alias("score")))


def approx_distinct_viewers(events: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct viewing handles per post, from mergeable theta sketches.

    A theta sketch keeps up to ``2 ** lg_entries`` hashes, so counts below that are
    those of distinct 64-bit hashes; larger ones have a relative standard error near
    0.8%. Sketches are combined map-side, so a post with very many viewers costs one
    sketch of bounded size per partition.
    """
    views = events.where((F.col("action") == "view") & F.col("user_handle").isNotNull())
    return (views.groupBy("post_id")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_handle", lg_entries)).cast("double")
                 .alias("viewers")))


def watch_time_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of watch_ms per client (null client is its own group).

    ``percentile_approx`` returns actual values of the group whose rank error
    is at most 1/accuracy of the group size.
    """
    views = events.where((F.col("action") == "view") & F.col("watch_ms").isNotNull())
    q = F.percentile_approx(F.col("watch_ms").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (views.groupBy("client").agg(q.alias("_q"))
            .select("client", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def frequent_posts(events: DataFrame, action: str = "view", support: float = 0.01) -> DataFrame:
    """Posts holding at least ``support`` of all ``action`` events, with their counts.

    Counts are exact: a hash aggregation with map-side combining ships at
    most one partial count per post and input partition, which is cheaper
    than a two-pass sketch and meets any error bound. The total N is a
    scalar computed by one aggregation job.
    """
    chosen = events.where(F.col("action") == action).select("post_id")
    total = chosen.count()
    counts = chosen.groupBy("post_id").agg(F.count(F.lit(1)).alias("views"))
    return (counts.where(F.col("views") >= F.lit(support * total))
            .select("post_id", F.col("views").cast("double").alias("views")))
