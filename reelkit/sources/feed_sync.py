"""Bring feeds of unknown length in completely, in steps that survive a stop.

A step asks every feed for its next pages, finds out whether the feed ends among them, lands the records of the
pages that succeeded and lists those that never did. Its tables and each feed's progress lie in one folder, which
counts only once all of them are written; a run that breaks off goes on with the step it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.operators import keyed_table as kt
from reelkit.sources import feed_api

FEEDS = (*feed_api.POST_FEEDS, feed_api.USER_FEED)
PROGRESS_SCHEMA = "feed string, next_page long"
PAGES_PER_STEP = 50_000


def _folders(spark: SparkSession, table: str, part: str) -> list[str]:
    return [f"{table}/version={n}/{part}" for n in kt.committed_versions(spark, table)]


def next_pages(spark: SparkSession, table: str) -> dict[str, int]:
    """The page that each feed goes on with; one row per feed and step is read."""
    start = dict.fromkeys(FEEDS, 1)
    done = _folders(spark, table, "progress")
    if done:
        rows = spark.read.schema(PROGRESS_SCHEMA).parquet(*done).groupBy("feed").agg(F.max("next_page").alias("next_page"))
        start |= {row["feed"]: row["next_page"] for row in rows.collect()}
    return start


def failed_pages(spark: SparkSession, table: str) -> DataFrame:
    """Pages that no response brought in so far: feed, page."""
    def listed(part: str) -> DataFrame:
        folders = _folders(spark, table, part)
        schema = "feed string, page long"
        return spark.read.schema(schema).parquet(*folders).distinct() if folders else spark.createDataFrame([], schema)

    return listed("failed").join(listed("counted"), ["feed", "page"], "left_anti")


def _unbroken(asked: DataFrame, start: dict[str, int]) -> dict[str, int]:
    """How many pages of each feed follow its start without a gap; a window sees one step's page numbers at most."""
    first = F.create_map(*[F.lit(x) for item in start.items() for x in item])[F.col("feed")]
    place = F.row_number().over(Window.partitionBy("feed").orderBy("page"))
    found = (asked.select("feed", "page").distinct().withColumn("_place", place)
             .where(F.col("page") == first + F.col("_place") - 1).groupBy("feed").count())
    return {row["feed"]: row["count"] for row in found.collect()}


def _answers(responses: DataFrame) -> DataFrame:
    """Per page the first accepted response in order of request (null if none), and how many it took."""
    when = F.struct("requested_at", "request_id")
    tried = feed_api.classify_pages(responses).select("feed", "page", when.alias("when"), F.col("reason").isNull().alias("ok"))
    first = tried.groupBy("feed", "page").agg(F.min(F.when(F.col("ok"), F.col("when"))).alias("first"))
    return (tried.join(first, ["feed", "page"]).where(F.col("first").isNull() | (F.col("when") <= F.col("first")))
            .groupBy("feed", "page").agg(F.first("first").getField("request_id").alias("request_id"),
                                         F.count("*").alias("attempts")))


def sync_step(spark: SparkSession, responses: DataFrame, table: str, start: dict[str, int], again: DataFrame | None,
              pages_per_step: int = PAGES_PER_STEP) -> dict[str, int]:
    """Land the next pages of every feed, and pages asked for ``again``; returns how many pages each feed went on."""
    wanted = F.lit(False)
    for feed, page in start.items():
        wanted = wanted | ((F.col("feed") == feed) & F.col("page").between(page, page + pages_per_step - 1))
    went_on = _unbroken(responses.where(wanted), start)
    wanted = F.lit(False)
    for feed, pages in went_on.items():
        wanted = wanted | ((F.col("feed") == feed) & F.col("page").between(start[feed], start[feed] + pages - 1))
    asked = responses.where(wanted)
    if again is not None:
        asked = asked.unionByName(responses.join(again, ["feed", "page"], "left_semi").select(responses.columns))

    step = kt.new_version(spark, table)
    answers = _answers(asked)
    answers.write.parquet(f"{step}/answers")
    answers = spark.read.schema(answers.schema).parquet(f"{step}/answers")
    counted = answers.where("request_id IS NOT NULL")
    counted.write.parquet(f"{step}/counted")
    answers.where("request_id IS NULL").select("feed", "page", "attempts").write.parquet(f"{step}/failed")
    items = feed_api.delivered_items(responses.join(counted, "request_id", "left_semi"))
    is_user = F.col("feed") == feed_api.USER_FEED
    feed_api.typed_records(items.where(~is_user), feed_api.POST_RECORD_FIELDS).write.parquet(f"{step}/posts")
    feed_api.typed_records(items.where(is_user), feed_api.USER_RECORD_FIELDS).write.parquet(f"{step}/users")
    spark.createDataFrame([(feed, page + went_on.get(feed, 0)) for feed, page in start.items()], PROGRESS_SCHEMA).coalesce(
        1).write.parquet(f"{step}/progress")
    kt.commit(spark, step)
    return went_on


def sync(spark: SparkSession, responses: DataFrame, table: str, pages_per_step: int = PAGES_PER_STEP,
         max_steps: int | None = None) -> None:
    """Go on with every feed until it ends, or for ``max_steps`` steps.

    ``responses`` answers for the service: all responses to a page, in order of ``requested_at`` and ``request_id``,
    of which the first accepted one counts. A feed ends before the first page without any response. Pages that
    failed in earlier runs are asked for once more, and a feed that has grown since then goes on where it ended.
    """
    begun = bool(kt.committed_versions(spark, table))
    again = failed_pages(spark, table) if begun else None
    steps = 0
    while max_steps is None or steps < max_steps:
        went_on = sync_step(spark, responses, table, next_pages(spark, table), again, pages_per_step)
        again, steps = None, steps + 1
        if max(went_on.values(), default=0) < pages_per_step:
            return


def landed(spark: SparkSession, table: str) -> DataFrame:
    """One row per landed record: feed, page, position, request_id, attempts, id."""
    columns = "request_id long, feed string, page long, position int, id long"
    records = spark.read.schema(columns).parquet(*_folders(spark, table, "posts"), *_folders(spark, table, "users"))
    counted = spark.read.schema("request_id long, attempts long").parquet(*_folders(spark, table, "counted"))
    return records.join(counted, "request_id").select(
        "feed", "page", "position", "request_id", F.col("attempts").cast("int").alias("attempts"), "id")
