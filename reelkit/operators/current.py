"""Latest version per key, as a partial (map-side combined) aggregation.

Feeds deliver the same post or user many times. The "current" row of a key is
the one first in a per-key ordering (latest ``fetched_at`` first, then tie
breakers). A window sort would send every version of a key to one task, and
a viral post holds a large share of all rows; ``min_by`` over an ordering
struct instead combines versions inside each map task, so the shuffle carries
at most one row per key and input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_key(col: Column) -> list[Column]:
    """Ordering fields that sort ``col`` descending with nulls last under ``min``.

    Works for numbers and timestamps: (is null, negated value).
    """
    return [col.isNull(), -col]


def desc_ts_key(col: Column) -> list[Column]:
    """As :func:`desc_key` for a timestamp column (compared in microseconds)."""
    return [col.isNull(), -F.unix_micros(col)]


def asc_key(col: Column) -> list[Column]:
    """Ordering fields that sort ``col`` ascending with nulls last under ``min``."""
    return [col.isNull(), col]


def latest_by(df: DataFrame, key: str | list[str], order: list[Column], columns: list[str] | None = None,
              ties: list[str] | None = None, also: list[Column] | None = None) -> DataFrame:
    """One row per ``key`` (a column or several): the row whose ``order`` is smallest.

    ``order`` is a list of ordering fields built with :func:`desc_key` /
    :func:`asc_key`; the row's columns come back unchanged. Rows tied on them
    are compared by the columns ``ties``, then by the other columns, all
    ascending with null first and NaN last, so the pick does not depend on
    partitioning, arrival order or, with ``ties``, on the columns asked for.
    ``also`` are aggregates over all rows of a key, computed in the same pass.
    """
    keys = [key] if isinstance(key, str) else key
    cols = columns or [c for c in df.columns if c not in keys]
    compared = list(dict.fromkeys([*(ties or []), *cols]))
    row = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *compared)
    picked = df.groupBy(*keys).agg(F.min(row).alias("_row"), *(also or []))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols], *picked.columns[len(keys) + 1:])


def post_order() -> list[Column]:
    """Current-post ordering: latest fetched_at, then larger view_count, then smaller feed."""
    return [*desc_ts_key(F.col("fetched_at")), *desc_key(F.col("view_count")), *asc_key(F.col("feed"))]


# Fields that decide between records of a post that are equal in feed, landing time and views.
POST_TIES = ["title", "username", "video_link", "comment_count", "upvote_count", "share_count", "average_rating",
             "category_name", "category_description"]


def user_order() -> list[Column]:
    """Current-user ordering: latest fetched_at, then larger follower_count, then larger share_count."""
    return [*desc_ts_key(F.col("fetched_at")), *desc_key(F.col("follower_count")),
            *desc_key(F.col("share_count"))]


CURRENT_POST_COLUMNS = [
    "fetched_at", "feed", "title", "username", "video_link", "comment_count", "upvote_count",
    "view_count", "exit_count", "rating_count", "average_rating", "share_count", "upvoted",
    "category_id", "category_name", "category_count", "category_description",
]


def current_posts(post_records: DataFrame, columns: list[str] | None = None, also: list[Column] | None = None) -> DataFrame:
    """Current version of every post id, with the category flattened.

    Columns: ``id`` plus ``columns`` (default :data:`CURRENT_POST_COLUMNS`);
    category fields are null when the category is null. Only these and the
    ordering fields are read from the scan. ``also`` are aggregates of these
    fields over all records of a post.
    """
    wanted = list(columns or CURRENT_POST_COLUMNS)
    return latest_by(_flat_records(post_records, wanted), "id", post_order(), wanted, POST_TIES, also)


def _flat_records(post_records: DataFrame, wanted: list[str]) -> DataFrame:
    work = list(dict.fromkeys(["fetched_at", "view_count", "feed", *POST_TIES, *wanted]))
    return post_records.select("id", *[F.col(f"category.{c[len('category_'):]}").alias(c) if c.startswith("category_")
                                       else F.col(c) for c in work])


def post_states(post_records: DataFrame, columns: list[str]) -> DataFrame:
    """What each post looked like at each moment it was landed: one row per ``id`` and ``fetched_at``.

    Of several records landed at one moment, that counts which would be the current one.
    """
    return latest_by(_flat_records(post_records, columns), ["id", "fetched_at"], post_order(), columns, POST_TIES)


def current_users(user_records: DataFrame, columns: list[str]) -> DataFrame:
    """Current record of every user id (latest fetched_at, then larger follower and share counts)."""
    cols = list(dict.fromkeys(["fetched_at", "follower_count", "share_count", *columns]))
    latest = latest_by(user_records.select("id", *cols), "id", user_order(), cols)
    return latest.select("id", *columns)
