"""Every version of a post that any source ever delivered, and the one that counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.operators.current import POST_TIES, latest_by, post_order
from reelkit.sources.feed_api import integer_field

VERSION_COLUMNS = ["id", "source", "fetched_at", "feed", "view_count", *POST_TIES]
COUNTERS = ("view_count", "comment_count", "upvote_count", "share_count")
EXPORT_FEEDS = {"view.csv": "view", "liked.csv": "like", "inspire.csv": "inspire", "rating.csv": "rating"}


def landed_versions(records: DataFrame) -> DataFrame:
    """Versions from landed post records."""
    category = [F.col(f"category.{name}").alias(f"category_{name}") for name in ("name", "description")]
    return records.select("*", F.lit("records").alias("source"), *category).select(VERSION_COLUMNS)


def delivered_versions(source: str, delivered: DataFrame, record: str) -> DataFrame:
    """Versions from VARIANT records beside ``feed`` and ``fetched_at``; a counter not written as an integer is null."""
    def field(path: str, kind: str) -> Column:
        return F.try_variant_get(F.col(record), f"$.{path}", kind)

    return delivered.select(
        F.lit(source).alias("source"), "fetched_at", "feed", integer_field(F.col(record), "id").alias("id"),
        *[integer_field(F.col(record), name).alias(name) for name in COUNTERS],
        *[field(name, "string").alias(name) for name in ("title", "username", "video_link")],
        field("average_rating", "double").alias("average_rating"), field("category.name", "string").alias("category_name"),
        field("category.description", "string").alias("category_description")).select(VERSION_COLUMNS)


def consolidate(versions: DataFrame) -> DataFrame:
    """One row per post id, from its latest version, with all ``sources`` that hold it.

    Undated versions are older than dated ones. Versions without an id are left out.
    """
    versions = versions.where("id IS NOT NULL")
    latest = latest_by(versions, "id", post_order(), VERSION_COLUMNS[1:], [*POST_TIES, "source"])
    sources = versions.groupBy("id").agg(F.array_sort(F.collect_set("source")).alias("sources"))
    return latest.join(sources, "id").select("id", "source", F.col("fetched_at").alias("seen_at"), "title", "username",
                                             "video_link", "view_count", "category_name", "sources")
