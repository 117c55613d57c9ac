"""Keyed tables maintained batch by batch: current posts, current users, daily post stats.

The input tables are replayed as batches (by month of landing or arrival);
each batch is merged into a versioned keyed table, and the job returns the
table after the last batch. The merges do not depend on batch order, and a
replayed batch changes nothing. The tables last: a later run over the same
folder merges its rows, in one batch, into what is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import keyed_table as kt
from reelkit.operators import upserts as up
from reelkit.operators.current import post_states
from reelkit.operators.history import versions
from reelkit.plans.common import FIRST_COPY_ORDER, FIRST_RECORD_ORDER
from reelkit.session import lasting_dir
from reelkit.sources.tables import read_table


def month_batches(df: DataFrame, ts_col: str) -> list[tuple[int, DataFrame]]:
    """Split a table into batches by calendar month of ``ts_col``, in month order.

    The distinct months are collected to the driver; there are a dozen per
    year of data. Each batch is a range of timestamps, which Parquet scans can
    skip files by.
    """
    month = F.unix_seconds(F.date_trunc("month", ts_col))
    months = sorted(r[0] for r in df.select(month.alias("m")).where("m IS NOT NULL").distinct().collect())
    if len(months) < 2:
        return [(0, df)]
    starts = [F.timestamp_seconds(F.lit(m)) for m in months]
    at = F.col(ts_col)
    # Rows without a timestamp travel with the first batch.
    return ([(0, df.where((at < starts[1]) | at.isNull()))]
            + [(i, df.where((at >= starts[i]) & (at < starts[i + 1]))) for i in range(1, len(starts) - 1)]
            + [(len(starts) - 1, df.where(at >= starts[-1]))])


def due_batches(spark: SparkSession, table: str, df: DataFrame, ts_col: str) -> list[tuple[int, DataFrame]]:
    """Monthly batches for a new table; for one with versions, all rows as the next batch.

    ``table`` is the part that each batch writes last, so a batch that was broken off is numbered anew.
    """
    due = kt.next_batch(spark, table)
    return [(due, df)] if due else month_batches(df, ts_col)


def upsert_posts(spark: SparkSession, table: str, batch_id: int, records: DataFrame) -> None:
    """Merge one batch of post records into the current-posts table at ``table``."""
    state, prints = up.post_batch_state(records)
    kt.upsert(spark, f"{table}/posts", batch_id, state, up.merge_posts, ["id"])
    kt.upsert(spark, f"{table}/prints", batch_id, prints, up.merge_prints, ["id", "fp"])


def read_current_posts(spark: SparkSession, table: str) -> DataFrame:
    posts = kt.read_version(spark, f"{table}/posts")
    prints = kt.read_version(spark, f"{table}/prints")
    return up.with_versions(posts, prints).select(
        "id", "fetched_at", "title", "username", "view_count", "comment_count", "upvote_count",
        "average_rating", "category_name", "feeds", "versions")


def current_posts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed table of each post's latest landed version, built by merging monthly batches."""
    table = lasting_dir(spark, "current_posts", folder)
    records = read_table(spark, folder, "post_records")
    for batch_id, batch in due_batches(spark, f"{table}/prints", records, "fetched_at"):
        upsert_posts(spark, table, batch_id, batch)
    return read_current_posts(spark, table)


def upsert_users(spark: SparkSession, table: str, batch_id: int, records: DataFrame) -> None:
    state, prints = up.user_batch_state(records)
    kt.upsert(spark, f"{table}/users", batch_id, state, up.merge_users, ["id"])
    kt.upsert(spark, f"{table}/prints", batch_id, prints, up.merge_prints, ["id", "fp"])


def current_users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed table of each user's latest landed record, built by merging monthly batches."""
    table = lasting_dir(spark, "current_users", folder)
    records = read_table(spark, folder, "user_records")
    for batch_id, batch in due_batches(spark, f"{table}/prints", records, "fetched_at"):
        upsert_users(spark, table, batch_id, batch)
    users = kt.read_version(spark, f"{table}/users")
    prints = kt.read_version(spark, f"{table}/prints")
    return up.with_versions(users, prints).select(
        "id", "fetched_at", "username", "bio", "follower_count", "share_count", "is_verified", "versions")


def upsert_daily(spark: SparkSession, table: str, batch_id: int, activity: DataFrame) -> None:
    """Merge one batch of activity into the daily post stats; seen event ids are kept alongside."""
    seen = kt.read_matching(spark, f"{table}/seen", activity, below=batch_id)
    fresh = up.new_events(activity, seen).persist()
    try:
        kt.upsert(spark, f"{table}/daily", batch_id, up.daily_counts(fresh), up.merge_daily, ["post_id"])
        kt.append(spark, f"{table}/seen", batch_id, fresh.select("activity_id"), ["activity_id"])
    finally:
        fresh.unpersist()


def daily_post_stats_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-post engagement totals, merged batch by batch in order of arrival."""
    table = lasting_dir(spark, "daily_post_stats", folder)
    activity = read_table(spark, folder, "post_activity")
    for batch_id, batch in due_batches(spark, f"{table}/seen", activity, "received_at"):
        upsert_daily(spark, table, batch_id, batch)
    return kt.read_version(spark, f"{table}/daily").select("post_id", "day", *up.DAILY_COUNTS)


HISTORY_COLUMNS = ["title", "username", "category_name", "view_count", "comment_count", "upvote_count", "share_count",
                   "average_rating"]


def upsert_history(spark: SparkSession, table: str, batch_id: int, records: DataFrame) -> None:
    """Merge one batch of post records into the table of what each post looked like at each moment."""
    kt.upsert(spark, table, batch_id, post_states(records, up.MOMENT_COLUMNS), up.merge_moments,
              ["id", "fetched_at"])


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Each post's dated versions; one lasts until the next begins, however late the records between them came."""
    moments = kt.read_version(spark, table).select("id", "fetched_at", F.struct(*HISTORY_COLUMNS).alias("state"))
    return versions(moments, "id", "fetched_at").select("id", "version", "valid_from", "valid_to", "state.*")


def post_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Full history of every post as dated versions, built by merging monthly batches."""
    table = f"{lasting_dir(spark, 'post_history', folder)}/moments"
    for batch_id, batch in due_batches(spark, table, read_table(spark, folder, "post_records"), "fetched_at"):
        upsert_history(spark, table, batch_id, batch)
    return read_history(spark, table)


POST_HISTORY_UPSERT_SQL = f"""
WITH m AS (SELECT id, fetched_at, {{'title': title, 'username': username, 'category_name': p.category.name,
                  'view_count': view_count, 'comment_count': comment_count, 'upvote_count': upvote_count,
                  'share_count': share_count, 'average_rating': average_rating}} AS state
           FROM post_records p QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY {FIRST_RECORD_ORDER}) = 1),
s AS (SELECT *, lag(state) OVER w AS previous, row_number() OVER w AS place FROM m WINDOW w AS (PARTITION BY id ORDER BY fetched_at)),
v AS (SELECT * FROM s WHERE place = 1 OR state IS DISTINCT FROM previous)
SELECT id, (row_number() OVER w)::INT AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, state.title,
       state.username, state.category_name, state.view_count, state.comment_count, state.upvote_count, state.share_count,
       state.average_rating
FROM v WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
"""

CURRENT_POSTS_UPSERT_SQL = f"""
WITH c AS (SELECT * FROM post_records p QUALIFY row_number() OVER (PARTITION BY id ORDER BY {FIRST_RECORD_ORDER}) = 1),
f AS (SELECT id, list_sort(list_distinct(list(feed))) AS feeds FROM post_records GROUP BY id),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM post_records) GROUP BY id)
SELECT c.id, c.fetched_at, c.title, c.username, c.view_count, c.comment_count, c.upvote_count, c.average_rating,
       c.category.name AS category_name, f.feeds, v.versions
FROM c JOIN f USING (id) JOIN v USING (id)
"""

CURRENT_USERS_UPSERT_SQL = """
WITH c AS (SELECT * FROM user_records
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, follower_count DESC NULLS LAST,
                                      share_count DESC NULLS LAST) = 1),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM user_records) GROUP BY id)
SELECT c.id, c.fetched_at, c.username, c.bio, c.follower_count, c.share_count, c.is_verified, v.versions
FROM c JOIN v USING (id)
"""

DAILY_POST_STATS_UPSERT_SQL = f"""
WITH ev AS (SELECT * FROM post_activity QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY {FIRST_COPY_ORDER}) = 1)
SELECT post_id, (occurred_at AT TIME ZONE 'UTC')::DATE AS day,
       count(*) FILTER (WHERE lower(trim(action, ' \t')) = 'view') AS views,
       count(*) FILTER (WHERE lower(trim(action, ' \t')) = 'like') AS likes,
       count(*) FILTER (WHERE lower(trim(action, ' \t')) = 'share') AS shares,
       count(*) FILTER (WHERE lower(trim(action, ' \t')) = 'rating') AS ratings,
       count(*) AS events
FROM ev GROUP BY 1, 2
"""
