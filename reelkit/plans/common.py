"""Inputs shared by the jobs, and SQL fragments shared by their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit.operators.activity import clean_events
from reelkit.operators.current import current_posts
from reelkit.sources.tables import read_table


def posts_now(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Current version of every post of the folder's post records."""
    return current_posts(read_table(spark, folder, "post_records"), columns)


def events(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated, cleaned activity events of the folder."""
    return clean_events(read_table(spark, folder, "post_activity"), columns)


# The order of a post's records and of an event's copies, of which the first counts, as DuckDB SQL.
FIRST_RECORD_ORDER = """fetched_at DESC NULLS LAST, view_count DESC NULLS LAST, feed ASC NULLS LAST, title NULLS FIRST,
    username NULLS FIRST, video_link NULLS FIRST, comment_count NULLS FIRST, upvote_count NULLS FIRST,
    share_count NULLS FIRST, average_rating NULLS FIRST, p.category.name NULLS FIRST, p.category.description NULLS FIRST"""
FIRST_COPY_ORDER = """received_at, user_id NULLS FIRST, username NULLS FIRST, post_id NULLS FIRST, action NULLS FIRST,
    rating NULLS FIRST, watch_ms NULLS FIRST, client NULLS FIRST, occurred_at NULLS FIRST"""

# The current version of each post, as DuckDB SQL (a CTE body).
CURRENT_POSTS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT p.*, p.category.name AS category_name, p.category.id AS category_id,
         p.category.description AS category_description, p.category.count AS category_count,
         row_number() OVER (PARTITION BY id ORDER BY {FIRST_RECORD_ORDER}) AS _rn
  FROM post_records p) WHERE _rn = 1
"""

# Deduplicated, cleaned events, as DuckDB SQL (a CTE body).
CLEAN_EVENTS_SQL = f"""
SELECT * EXCLUDE (_rn, action), lower(trim(action, ' \t')) AS action,
       nullif(lower(trim(username, ' \t')), '') AS user_handle
FROM (SELECT a.*, row_number() OVER (PARTITION BY activity_id ORDER BY {FIRST_COPY_ORDER}) AS _rn
      FROM post_activity a) WHERE _rn = 1
"""


def with_current(sql: str) -> str:
    return f"WITH cur AS MATERIALIZED ({CURRENT_POSTS_SQL})\n{sql}"


def with_events(sql: str) -> str:
    return f"WITH ev AS MATERIALIZED ({CLEAN_EVENTS_SQL})\n{sql}"


def with_current_and_events(sql: str) -> str:
    return f"WITH cur AS MATERIALIZED ({CURRENT_POSTS_SQL}),\nev AS MATERIALIZED ({CLEAN_EVENTS_SQL})\n{sql}"
