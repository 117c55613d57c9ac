"""Jobs over the activity log: users, sessions, lateness, trending and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.text import normalize_handle
from reelkit.functions.time import utc_day
from reelkit.operators import activity as act
from reelkit.operators.co_views import co_viewed
from reelkit.operators.ranking import top_k
from reelkit.plans.common import events, posts_now, with_current_and_events, with_events
from reelkit.sources.tables import read_table

TRENDING_REFERENCE_TIME = "2026-07-01 00:00:00+00:00"


def known_users(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each request's user has interaction history (by normalised handle)."""
    requests = read_table(spark, folder, "rec_requests")
    known = act.known_handles(read_table(spark, folder, "post_activity"))
    return act.flag_known(requests, known).select("request_id", "normalized_username", "is_known")


def handle_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw activity handle with its normalised form and matching user id."""
    raw = (read_table(spark, folder, "post_activity").select(F.col("username").alias("raw_username"))
           .where(F.col("raw_username").isNotNull()).distinct()
           .withColumn("normalized", normalize_handle(F.col("raw_username"))))
    users = (read_table(spark, folder, "user_records")
             .groupBy(normalize_handle(F.col("username")).alias("normalized"))
             .agg(F.min("id").alias("user_id")))
    return (raw.join(users, "normalized", "left")
            .select("raw_username", "normalized", "user_id",
                    (F.col("raw_username") != F.col("normalized")).alias("variant")))


def interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse handle-by-post matrix of event counts."""
    return act.interaction_matrix(events(spark, folder, ["username", "post_id", "action"]))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct active handles per UTC day of the action."""
    return act.daily_active_users(events(spark, folder, ["username", "action", "occurred_at"]))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per handle, split by more than thirty idle minutes."""
    return act.user_sessions(events(spark, folder, ["username", "post_id", "action", "occurred_at"]))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late activity arrives, per UTC day of arrival."""
    return act.late_event_report(events(spark, folder, ["action", "occurred_at", "received_at"]))


def approx_distinct_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct viewing handles per post (HyperLogLog++)."""
    return act.approx_distinct_viewers(events(spark, folder, ["username", "post_id", "action"]))


def watch_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 watch time per client."""
    return act.watch_time_quantiles(events(spark, folder, ["action", "watch_ms", "client"]))


def approx_top_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts receiving at least one percent of all view events."""
    return act.frequent_posts(events(spark, folder, ["post_id", "action"]), "view", 0.01)


def exit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of exits per view, for posts with at least 100 view events."""
    return act.exit_rate(events(spark, folder, ["post_id", "action"]))


def trending_posts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Posts ranked by engagement decayed with a one-day half-life."""
    scores = act.trending_scores(events(spark, folder, ["post_id", "action", "occurred_at"]),
                                 TRENDING_REFERENCE_TIME)
    return top_k(scores, k, [F.desc("score"), F.asc("post_id")]).select("rank", "post_id", "score")


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per handle: events, posts, views, likes, first and last activity, user ids."""
    return act.user_activity_summary(
        events(spark, folder, ["user_id", "username", "post_id", "action", "occurred_at"]))


def category_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """View events per UTC day and category of the viewed (current) post."""
    views = (events(spark, folder, ["post_id", "action", "occurred_at"])
             .where(F.col("action") == "view"))
    cats = (posts_now(spark, folder, ["category_name"]).where(F.col("category_name").isNotNull())
            .select(F.col("id").alias("post_id"), "category_name"))
    return (views.join(cats, "post_id")
            .groupBy(utc_day(F.col("occurred_at")).alias("day"), "category_name")
            .agg(F.count(F.lit(1)).alias("views")))


def rating_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reported average rating of each post against the mean of its rating events."""
    ratings = (events(spark, folder, ["post_id", "action", "rating"])
               .where((F.col("action") == "rating") & F.col("rating").isNotNull())
               .groupBy("post_id")
               .agg(F.count(F.lit(1)).alias("rating_events"), F.avg("rating").alias("events_mean")))
    reported = posts_now(spark, folder, ["average_rating"]).select(
        F.col("id").alias("post_id"), F.col("average_rating").alias("reported"))
    return (ratings.join(reported, "post_id", "left")
            .select("post_id", "rating_events", "events_mean", "reported",
                    (F.col("reported") - F.col("events_mean")).alias("difference")))


KNOWN_USERS_SQL = """
WITH known AS (SELECT DISTINCT lower(trim(username, ' \t')) AS h FROM post_activity
               WHERE username IS NOT NULL AND lower(trim(username, ' \t')) <> '')
SELECT request_id, lower(trim(username, ' \t')) AS normalized_username,
       coalesce(lower(trim(username, ' \t')) IN (SELECT h FROM known), false) AS is_known
FROM rec_requests
"""

HANDLE_NORMALIZATION_SQL = """
WITH raw AS (SELECT DISTINCT username AS raw_username FROM post_activity WHERE username IS NOT NULL),
u AS (SELECT lower(trim(username, ' \t')) AS normalized, min(id) AS user_id FROM user_records GROUP BY 1)
SELECT r.raw_username, lower(trim(r.raw_username, ' \t')) AS normalized, u.user_id,
       r.raw_username <> lower(trim(r.raw_username, ' \t')) AS variant
FROM raw r LEFT JOIN u ON u.normalized = lower(trim(r.raw_username, ' \t'))
"""

INTERACTION_MATRIX_SQL = with_events("""
SELECT user_handle, post_id, count(*)::DOUBLE AS value FROM ev
WHERE user_handle IS NOT NULL GROUP BY user_handle, post_id
""")

DAILY_ACTIVE_USERS_SQL = with_events("""
SELECT (occurred_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS events,
       count(DISTINCT user_handle) AS active_users
FROM ev GROUP BY 1
""")

USER_SESSIONS_SQL = with_events("""
, g AS (SELECT user_handle, occurred_at, post_id,
          CASE WHEN lag(occurred_at) OVER w IS NULL
                 OR occurred_at - lag(occurred_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS nw
        FROM ev WHERE user_handle IS NOT NULL
        WINDOW w AS (PARTITION BY user_handle ORDER BY occurred_at, activity_id)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_handle ORDER BY occurred_at, post_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_handle, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       count(*) AS events, count(DISTINCT post_id) AS posts
FROM s GROUP BY user_handle, sid
""")

LATE_EVENT_REPORT_SQL = with_events("""
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(occurred_at) > 3600000000) AS late_events,
       max(trunc((epoch_us(received_at) - epoch_us(occurred_at)) / 1000000.0))::BIGINT AS max_delay_seconds
FROM ev GROUP BY 1
""")

EXIT_RATE_SQL = with_events("""
SELECT post_id, views, exits, exits / views AS exit_rate FROM (
  SELECT post_id, count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'exit') AS exits
  FROM ev GROUP BY post_id) WHERE views >= 100
""")

TRENDING_POSTS_SQL = with_events("""
SELECT (row_number() OVER (ORDER BY score DESC, post_id))::INT AS rank, post_id, score FROM (
  SELECT post_id, sum(CASE WHEN h <= 0 THEN 1.0 ELSE pow(0.5, h / 24.0) END) AS score FROM (
    SELECT post_id, (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(occurred_at)) / 3600000000.0 AS h
    FROM ev WHERE action IN ('view', 'like', 'inspire', 'share', 'rating')) GROUP BY post_id)
QUALIFY rank <= 20
""")

USER_ACTIVITY_SUMMARY_SQL = with_events("""
SELECT user_handle, count(*) AS events, count(DISTINCT post_id) AS posts,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
       min(occurred_at) AS first_seen, max(occurred_at) AS last_seen, count(DISTINCT user_id) AS user_ids
FROM ev WHERE user_handle IS NOT NULL GROUP BY user_handle
""")

APPROX_TOP_POSTS_SQL = with_events("""
SELECT post_id, count(*)::DOUBLE AS views FROM ev WHERE action = 'view' GROUP BY post_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ev WHERE action = 'view')
""")

CATEGORY_DAILY_VIEWS_SQL = with_current_and_events("""
SELECT (e.occurred_at AT TIME ZONE 'UTC')::DATE AS day, c.category_name, count(*) AS views
FROM ev e JOIN cur c ON c.id = e.post_id
WHERE e.action = 'view' AND c.category_name IS NOT NULL GROUP BY 1, 2
""")

RATING_RECONCILIATION_SQL = with_current_and_events("""
SELECT r.post_id, r.rating_events, r.events_mean, c.average_rating AS reported,
       c.average_rating - r.events_mean AS difference
FROM (SELECT post_id, count(*) AS rating_events, avg(rating) AS events_mean FROM ev
      WHERE action = 'rating' AND rating IS NOT NULL GROUP BY post_id) r
LEFT JOIN cur c ON c.id = r.post_id
""")


AFFINITY_ACTIONS = ("view", "like")


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user handle and category: view and like events, and their share of the user's total.

    Events are deduplicated and cleaned as everywhere; each event counts for
    the category of its post's current version. Events on posts without a
    current post or category are left out of both counts.
    """
    ev = (events(spark, folder, ["username", "post_id", "action"])
          .where(F.col("action").isin(*AFFINITY_ACTIONS) & F.col("user_handle").isNotNull()))
    cats = (posts_now(spark, folder, ["category_name"]).where(F.col("category_name").isNotNull())
            .select(F.col("id").alias("post_id"), "category_name"))
    per_cat = (ev.join(cats, "post_id").groupBy("user_handle", "category_name")
               .agg(F.count(F.lit(1)).alias("events")))
    totals = per_cat.groupBy("user_handle").agg(F.sum("events").alias("_total"))
    return (per_cat.join(totals, "user_handle")
            .select("user_handle", "category_name", "events", (F.col("events") / F.col("_total")).alias("share")))


def co_viewed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """For every post the six posts whose viewers overlap most with its own."""
    return co_viewed(events(spark, folder, ["username", "post_id", "action"]).where("action = 'view'"))



CATEGORY_AFFINITY_SQL = with_current_and_events("""
, pc AS (SELECT e.user_handle, c.category_name, count(*) AS events
         FROM ev e JOIN cur c ON c.id = e.post_id
         WHERE e.action IN ('view', 'like') AND e.user_handle IS NOT NULL AND c.category_name IS NOT NULL
         GROUP BY 1, 2)
SELECT user_handle, category_name, events, events / sum(events) OVER (PARTITION BY user_handle) AS share FROM pc
""")

CO_VIEWED_POSTS_SQL = with_events("""
, seen AS (SELECT DISTINCT post_id, user_handle FROM ev WHERE action = 'view' AND user_handle IS NOT NULL),
n AS (SELECT post_id, count(*) AS viewers FROM seen GROUP BY post_id),
pairs AS (SELECT a.post_id, b.post_id AS neighbor_id, count(*) AS shared_viewers
          FROM seen a JOIN seen b ON a.user_handle = b.user_handle AND a.post_id <> b.post_id GROUP BY ALL),
scored AS (SELECT p.*, shared_viewers / (x.viewers + y.viewers - shared_viewers) AS score
           FROM pairs p JOIN n x USING (post_id) JOIN n y ON y.post_id = p.neighbor_id)
SELECT post_id, (row_number() OVER (PARTITION BY post_id ORDER BY score DESC, neighbor_id))::INT AS rank,
       neighbor_id, shared_viewers, score
FROM scored QUALIFY rank <= 6
""")
