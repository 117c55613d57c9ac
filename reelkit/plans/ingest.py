"""Ingestion jobs: feed pages, legacy exports, flattening, the merged table and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import consolidate as cs
from reelkit.operators import keyed_table as kt
from reelkit.operators import merge as mg
from reelkit.session import lasting_dir
from reelkit.sources import feed_api, feed_sync, legacy_exports
from reelkit.sources.csv_files import missing_as_null, read_csv, write_csv
from reelkit.sources.tables import read_table

LANDED_COLUMNS = ["request_id", "feed", "page", "position", "id", "username", "title"]


def ingest_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land every record of accepted feed pages and return the landed rows.

    Records go to a Parquet table partitioned by feed (all fields kept,
    declared schema), rejected pages to a table of their own with the
    reason; the rows come back from the landed tables. A later run over the
    same folder only lands requests that are new.
    """
    out = lasting_dir(spark, "feed_pages", folder)
    paths = feed_api.land_feed_pages(spark, read_table(spark, folder, "feed_pages"), out)
    # Declared schemas: a feed without accepted pages leaves no files to infer from.
    posts = spark.read.schema(feed_api.landed_schema(feed_api.POST_RECORD_FIELDS, partitioned=True)).parquet(
        paths["posts"]).select(*LANDED_COLUMNS)
    users = spark.read.schema(feed_api.landed_schema(feed_api.USER_RECORD_FIELDS)).parquet(paths["users"]).select(
        "request_id", "feed", "page", "position", "id", "username", F.lit(None).cast("string").alias("title"))
    return posts.unionByName(users).select(*LANDED_COLUMNS)


def sync_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed from its first page to its end, which nothing tells beforehand; a later run goes on from there."""
    table = lasting_dir(spark, "feed_sync", folder)
    feed_sync.sync(spark, read_table(spark, folder, "feed_pages"), table)
    return feed_sync.landed(spark, table)


def consolidate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every post ever collected, from landed records, page responses and old exports, with its origin.

    Pages and payloads that can't be read are written aside with the reason.
    """
    out = lasting_dir(spark, "all_posts", folder)
    pages = feed_api.classify_pages(read_table(spark, folder, "feed_pages").where(F.col("feed") != feed_api.USER_FEED))
    delivered = pages.where("reason IS NULL").select("feed", F.col("requested_at").alias("fetched_at"), F.explode("items").alias("item"))
    names = F.create_map(*[F.lit(x) for pair in cs.EXPORT_FEEDS.items() for x in pair])
    rows = read_table(spark, folder, "legacy_rows").where(F.col("source_file").isin(*cs.EXPORT_FEEDS))
    decoded = legacy_exports.decode_payloads(rows).select(
        "row_id", "payload", "decoded", "record", names[F.col("source_file")].alias("feed"),
        F.lit(None).cast("timestamp").alias("fetched_at"))
    kt.replace(f"{out}/rejected_pages", pages.where("reason IS NOT NULL").drop("items"))
    kt.replace(f"{out}/rejected_payloads", decoded.where("NOT decoded").select("row_id", "feed", "payload", F.lit("no literal").alias("reason")))
    # Versions are stored once, as both the latest one and the sources are taken from them.
    versions = kt.replace(f"{out}/versions", cs.landed_versions(read_table(spark, folder, "post_records"))
                          .unionByName(cs.delivered_versions("pages", delivered, "item"))
                          .unionByName(cs.delivered_versions("exports", decoded.where("decoded"), "record")))
    return kt.replace(f"{out}/posts", cs.consolidate(versions))


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed page responses that ingestion rejects, with the reason."""
    return feed_api.page_rejects(read_table(spark, folder, "feed_pages"))


def feed_page_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch health per feed."""
    return feed_api.feed_page_summary(read_table(spark, folder, "feed_pages"))


def decode_legacy_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the literal-text records of the old CSV exports, flagging rows that do not decode."""
    rows = read_table(spark, folder, "legacy_rows")
    paths = legacy_exports.land_legacy_rows(rows, lasting_dir(spark, "legacy_rows", folder))
    # The result comes from the landed tables: every payload is decoded once.
    records_schema = legacy_exports.decoded_records(legacy_exports.decode_payloads(rows)).schema
    good = spark.read.schema(records_schema).parquet(paths["records"]).select(
        "row_id", "source_file", F.lit(True).alias("decoded"), "id", "username", "title")
    quarantine_schema = legacy_exports.quarantined(legacy_exports.decode_payloads(rows)).schema
    bad = spark.read.schema(quarantine_schema).parquet(paths["quarantine"]).select(
        "row_id", "source_file", F.lit(False).alias("decoded"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("username"), F.lit(None).cast("string").alias("title"))
    return good.unionByName(bad)


def merge_legacy_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The merged table straight from the old CSV exports; rows that do not decode are written aside with their payload."""
    out = lasting_dir(spark, "legacy_merge", folder)
    records = legacy_exports.loose_records(legacy_exports.decode_payloads(read_table(spark, folder, "legacy_rows")))
    # Written once, as every reader of the records would decode the payloads again.
    records = kt.replace(f"{out}/records", records)
    kt.replace(f"{out}/quarantine", records.where("NOT decoded").select("row_id", "source_file", "payload"))
    return kt.replace(f"{out}/merged", mg.merge_exports(records.where("decoded").drop("decoded", "payload")))


def legacy_features(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement score and text summary of each merged row of the old exports.

    The merged table passes through header CSV files, where texts that spell a missing value count as missing.
    """
    merged = merge_legacy_exports(spark, folder)
    out = lasting_dir(spark, "legacy_features", folder)
    files = kt.new_version(spark, f"{out}/csv")
    write_csv(merged, files)
    return kt.replace(f"{out}/features", mg.prepare_features(missing_as_null(read_csv(spark, files, merged.schema))))


def flatten_post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed post records in the merge shape."""
    return mg.flatten_post_records(read_table(spark, folder, "post_records"))


def merged_table(spark: SparkSession, folder: str) -> DataFrame:
    """The merged table of the folder's post and user records (lazy)."""
    return mg.build_merged_table(read_table(spark, folder, "post_records"),
                                 read_table(spark, folder, "user_records"))


def build_merged_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the four feeds and attach users; the result becomes the current Parquet snapshot and is read back."""
    return kt.replace(f"{lasting_dir(spark, 'merged', folder)}/merged", merged_table(spark, folder))


def prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement score and text summary of every merged row, written next to the merged table."""
    merged = build_merged_table(spark, folder)
    return kt.replace(f"{lasting_dir(spark, 'merged', folder)}/features", mg.prepare_features(merged))


EXPORT_COLUMNS = ["id", "title", "username", "video_link", "view_count", "average_rating", "category_name", "bio"]


def merged_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged table as header CSV and return the files read back, which must hold the same rows."""
    merged = merged_table(spark, folder)
    out = kt.new_version(spark, f"{lasting_dir(spark, 'merged', folder)}/csv")
    write_csv(merged, out)
    exported = read_csv(spark, out, merged.schema)
    if _digest(exported) != _digest(merged):
        raise ValueError(f"the files in {out} do not read back as the merged rows")
    return exported.select(*EXPORT_COLUMNS)


def _digest(rows: DataFrame) -> tuple:
    """The number of rows and the sum of their hashes, equal for equal rows in any order.

    Nulls are hashed as flags too, as the row hash skips them.
    """
    nulls = F.array(*[F.col(c).isNull() for c in rows.columns])
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(nulls, *rows.columns).cast("decimal(38,0)"))).first())


PAGE_REJECTS_SQL = """
SELECT * FROM (
SELECT request_id, feed, page, http_status,
  CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http'
       WHEN try(json(body)) IS NULL OR json_type(try(json(body))) <> 'OBJECT' THEN 'parse'
       WHEN json_extract_string(body, '$.status') IS DISTINCT FROM 'success'
         OR json_type(body, CASE WHEN feed = 'users' THEN '$.users' ELSE '$.posts' END) IS DISTINCT FROM 'ARRAY'
         THEN 'envelope' END AS reason
FROM feed_pages) WHERE reason IS NOT NULL
"""

FLATTEN_POST_RECORDS_SQL = """
SELECT id, feed, page, fetched_at, title, username, video_link, comment_count, upvote_count, view_count,
       exit_count, rating_count, average_rating, share_count, upvoted, category.id AS category_id,
       category.name AS category_name, category.count AS category_count,
       category.description AS category_description
FROM post_records
"""

MERGED_SQL = """
WITH p AS (
  SELECT id, title, comment_count, upvote_count, view_count, exit_count, rating_count, average_rating,
         share_count, upvoted, category.name AS category_name, category.count AS category_count,
         category.description AS category_description, username, category.id AS category_id, video_link,
         bool_or(feed = 'view') AS in_view, bool_or(feed = 'like') AS in_like,
         bool_or(feed = 'inspire') AS in_inspire, bool_or(feed = 'rating') AS in_rating
  FROM post_records GROUP BY ALL),
u AS (SELECT * FROM user_records
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, follower_count DESC NULLS LAST,
                                 share_count DESC NULLS LAST) = 1),
merged AS (
SELECT coalesce(p.id, u.id) AS id, p.title, p.username, p.video_link, p.comment_count, p.upvote_count,
       p.view_count, p.exit_count, p.rating_count, p.average_rating, p.share_count AS share_count_post,
       p.upvoted, p.category_id, p.category_name, p.category_count, p.category_description,
       coalesce(p.in_view, false) AS in_view, coalesce(p.in_like, false) AS in_like,
       coalesce(p.in_inspire, false) AS in_inspire, coalesce(p.in_rating, false) AS in_rating,
       u.bio, u.role, u.share_count AS share_count_user, u.follower_count, u.following_count, u.is_verified
FROM p FULL OUTER JOIN u ON p.id = u.id)
"""

BUILD_MERGED_TABLE_SQL = MERGED_SQL + "SELECT * FROM merged"

PREPARE_FEATURES_SQL = MERGED_SQL + """
SELECT id, username, title,
       (coalesce(comment_count, 0) + coalesce(upvote_count, 0) + coalesce(view_count, 0)
        + coalesce(share_count_user, 0))::DOUBLE AS engagement_score,
       concat_ws(' ', coalesce(title, 'nan'), coalesce(bio, 'nan'), coalesce(category_name, 'nan'),
                 coalesce(category_description, 'nan')) AS metadata
FROM merged
"""

MERGED_CSV_EXPORT_SQL = MERGED_SQL + """
SELECT id, title, username, video_link, view_count, average_rating, category_name, bio FROM merged
"""

FEED_PAGE_SUMMARY_SQL = """
WITH c AS (
  SELECT feed, page, http_status,
    CASE WHEN http_status = 200 AND try(json(body)) IS NOT NULL AND json_type(try(json(body))) = 'OBJECT'
          AND json_extract_string(body, '$.status') = 'success'
          AND json_type(body, CASE WHEN feed = 'users' THEN '$.users' ELSE '$.posts' END) = 'ARRAY'
         THEN json_array_length(body, CASE WHEN feed = 'users' THEN '$.users' ELSE '$.posts' END) END AS n
  FROM feed_pages)
SELECT feed, count(*) AS requests, count(n) AS accepted, coalesce(sum(n), 0)::BIGINT AS records,
       count(DISTINCT page) AS distinct_pages, count(*) - count(DISTINCT page) AS repeated_requests,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed_http
FROM c GROUP BY feed
"""


def paged_feed_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read every recorded feed page through the partitioned page source and parse its records.

    The page source replays the recorded responses of ``feed_pages`` (the
    latest response per page); against the live service the same job uses
    the ``http`` transport with the caller's endpoint and token.
    """
    from reelkit.sources import paged_feed
    from reelkit.sources.tables import table_path

    pages_table = read_table(spark, folder, "feed_pages")
    last = {r["feed"]: int(r["last"]) for r in
            pages_table.groupBy("feed").agg(F.max("page").alias("last")).collect()}
    pages = paged_feed.read_pages(spark, sorted(last), last, transport="table", pages_per_partition=100,
                                  path=table_path(folder, "feed_pages"))
    numbered = pages.withColumn("request_id", F.xxhash64("feed", "page"))
    return feed_api.delivered_records(numbered).select("feed", "page", "position", "id", "username", "title")
