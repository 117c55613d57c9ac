"""Profiling, validation and catalogue jobs over the landed records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.time import parse_created_text
from reelkit.operators import keyed_table as kt
from reelkit.operators import profile as prof
from reelkit.operators.merge import build_merged_table
from reelkit.operators.ranking import top_k
from reelkit.plans.common import posts_now, with_current
from reelkit.session import lasting_dir
from reelkit.sources.tables import read_table

COUNTERS = ["comment_count", "upvote_count", "view_count", "exit_count", "rating_count", "share_count",
            "average_rating"]

FIRST_COLUMNS = [
    ("post_records", "id"), ("user_records", "id"), ("feed_pages", "request_id"), ("legacy_rows", "row_id"),
    ("post_activity", "activity_id"), ("rec_requests", "request_id"), ("mood_categories", "mood"),
]


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-null count of every top-level column of the post records."""
    return prof.column_profile(read_table(spark, folder, "post_records"))


def describe_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of each numeric post counter over all landed records."""
    return prof.describe_numeric(read_table(spark, folder, "post_records"), COUNTERS)


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed post records per exact category name."""
    records = read_table(spark, folder, "post_records")
    return (records.select(F.col("category.name").alias("category_name"))
            .where(F.col("category_name").isNotNull())
            .groupBy("category_name").agg(F.count(F.lit(1)).alias("rows")))


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the first column of each input table identifies its rows."""
    parts = [prof.key_profile(read_table(spark, folder, t).select(c), t, c) for t, c in FIRST_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


def preview_posts(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first twenty landed post records in key order."""
    records = read_table(spark, folder, "post_records").select("id", "fetched_at", "feed", "page", "title")
    order = [F.asc("id"), F.asc("fetched_at"), F.asc("feed"), F.asc("page")]
    return top_k(records, n, order).select("rank", "id", "fetched_at", "feed", "title")


def duplicate_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact re-deliveries per feed: rows, distinct rows, duplicates and distinct ids."""
    records = read_table(spark, folder, "post_records")
    per_feed = records.groupBy("feed").agg(F.count(F.lit(1)).alias("rows"),
                                           F.countDistinct("id").alias("distinct_ids"))
    distinct = records.distinct().groupBy("feed").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return (per_feed.join(distinct, "feed")
            .select("feed", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                    "distinct_ids"))


def counter_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose reported view count changed between landings."""
    records = read_table(spark, folder, "post_records")
    per_id = (records.distinct().groupBy("id")
              .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("view_count").alias("view_values"),
                   F.min("view_count").alias("min_views"), F.max("view_count").alias("max_views")))
    return per_id.where(F.col("view_values") >= 2)


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Posts counted by the exact combination of feeds they appear in."""
    records = read_table(spark, folder, "post_records").select("id", "feed")
    sets = records.groupBy("id").agg(F.array_join(F.array_sort(F.collect_set("feed")), "+").alias("feeds"))
    return sets.groupBy("feeds").agg(F.count(F.lit(1)).alias("posts"))


def category_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Category dimension from embedded category records, with conflicting names exposed."""
    records = read_table(spark, folder, "post_records")
    cats = records.where(F.col("category").isNotNull() & F.col("category.id").isNotNull()).select(
        F.col("category.id").alias("category_id"), F.col("category.name").alias("name"),
        F.col("category.description").alias("description"), F.col("category.count").alias("count"))
    base = cats.groupBy("category_id").agg(F.array_sort(F.collect_set("name")).alias("names"),
                                          F.max("count").alias("max_count"),
                                          F.count(F.lit(1)).alias("records"))
    desc_counts = (cats.where(F.col("description").isNotNull())
                   .groupBy("category_id", "description").agg(F.count(F.lit(1)).alias("n")))
    top_desc = desc_counts.groupBy("category_id").agg(
        F.min_by("description", F.struct((-F.col("n")).alias("n"), F.col("description"))).alias("description"))
    return (base.join(top_desc, "category_id", "left")
            .select("category_id", "names", "description", "max_count", "records"))


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Creation-time text parsed into instants, with a flag for values that do not parse."""
    pairs = (read_table(spark, folder, "post_records").select("id", "created_at")
             .where(F.col("created_at").isNotNull()).distinct())
    parsed = pairs.withColumn("created_ts", parse_created_text(F.col("created_at")))
    return parsed.withColumn("parsed", F.col("created_ts").isNotNull())


def _set_aside(passing: DataFrame, failing: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write passing rows and, with their reasons, failing rows to tables of their own; both read back."""
    return kt.replace(f"{out}/accepted", passing), kt.replace(f"{out}/quarantine", failing)


def accepted_post_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(post records fit for the merge, quarantined ones with reasons), both written first."""
    passing, failing = prof.split_by_checks(read_table(spark, folder, "post_records"), prof.post_record_checks())
    return _set_aside(passing, failing, lasting_dir(spark, "post_validation", folder))


def validate_post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed post records failing a basic rule, with the names of the failed rules; the others are merged and written."""
    accepted, failing = accepted_post_records(spark, folder)
    merged = build_merged_table(accepted, read_table(spark, folder, "user_records"))
    kt.replace(f"{lasting_dir(spark, 'post_validation', folder)}/merged", merged)
    return failing.select("id", "feed", "fetched_at", "reasons")


def user_record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Landed user records with malformed fields, with the names of the failed rules."""
    passing, failing = prof.split_by_checks(read_table(spark, folder, "user_records"), prof.user_record_checks())
    _, failing = _set_aside(passing, failing, lasting_dir(spark, "user_validation", folder))
    return failing.select("id", "fetched_at", "reasons")


def lookup_seed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The current post named as seed by each recommendation request."""
    requests = read_table(spark, folder, "rec_requests").select("request_id", "seed_post_id").where(
        F.col("seed_post_id").isNotNull())
    cur = posts_now(spark, folder, ["title", "video_link", "category_name"]).withColumnRenamed("id", "seed_post_id")
    return requests.join(cur, "seed_post_id").select("request_id", "seed_post_id", "title", "video_link",
                                                     "category_name")


DESCRIBE_COUNTERS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM (SELECT {c}::DOUBLE AS v FROM post_records WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))
""" for c in COUNTERS)

CATEGORY_VALUE_COUNTS_SQL = """
SELECT category.name AS category_name, count(*) AS rows FROM post_records
WHERE category.name IS NOT NULL GROUP BY 1
"""

KEY_UNIQUENESS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(DISTINCT {c}) AS distinct_values,
       count({c}) = count(DISTINCT {c}) AS is_unique FROM {t}
""" for t, c in FIRST_COLUMNS)

PREVIEW_POSTS_SQL = """
SELECT (row_number() OVER (ORDER BY id, fetched_at, feed, page))::INT AS rank, id, fetched_at, feed, title
FROM post_records QUALIFY rank <= 20
"""

DUPLICATE_RECORDS_REPORT_SQL = """
SELECT a.feed, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS duplicate_rows, a.distinct_ids
FROM (SELECT feed, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM post_records GROUP BY feed) a
JOIN (SELECT feed, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM post_records) GROUP BY feed) d
USING (feed)
"""

COUNTER_DRIFT_REPORT_SQL = """
SELECT id, count(*) AS versions, count(DISTINCT view_count) AS view_values,
       min(view_count) AS min_views, max(view_count) AS max_views
FROM (SELECT DISTINCT * FROM post_records) GROUP BY id HAVING count(DISTINCT view_count) >= 2
"""

FEED_OVERLAP_SQL = """
SELECT feeds, count(*) AS posts FROM (
  SELECT id, array_to_string(list_sort(list_distinct(list(feed))), '+') AS feeds FROM post_records GROUP BY id)
GROUP BY feeds
"""

CATEGORY_CATALOG_SQL = """
WITH c AS (SELECT category.id AS category_id, category.name AS name, category.description AS description,
                  category.count AS cnt FROM post_records WHERE category IS NOT NULL AND category.id IS NOT NULL),
d AS (SELECT category_id, description FROM (
        SELECT category_id, description, count(*) AS n FROM c WHERE description IS NOT NULL GROUP BY 1, 2)
      QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY n DESC, description) = 1)
SELECT b.category_id, b.names, d.description, b.max_count, b.records FROM (
  SELECT category_id, list_sort(list_distinct(list(name))) AS names, max(cnt) AS max_count, count(*) AS records
  FROM c GROUP BY category_id) b LEFT JOIN d USING (category_id)
"""

PARSE_CREATED_AT_SQL = """
SELECT id, created_at, ts AS created_ts, ts IS NOT NULL AS parsed FROM (
  SELECT DISTINCT id, created_at,
    CASE WHEN regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
              OR regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(replace(replace(created_at, 'T', ' '), 'Z', '') || '+00', '%Y-%m-%d %H:%M:%S%z')
         WHEN regexp_full_match(created_at, '\\d+') THEN to_timestamp(created_at::BIGINT)
    END AS ts
  FROM post_records WHERE created_at IS NOT NULL)
"""

VALIDATE_POST_RECORDS_SQL = """
SELECT id, feed, fetched_at, reasons FROM (
  SELECT id, feed, fetched_at, list_filter([
    CASE WHEN coalesce(comment_count < 0 OR upvote_count < 0 OR view_count < 0 OR exit_count < 0
                       OR rating_count < 0 OR share_count < 0, false) THEN 'negative_counter' END,
    CASE WHEN comment_count IS NULL OR upvote_count IS NULL OR view_count IS NULL OR share_count IS NULL
         THEN 'missing_counter' END,
    CASE WHEN coalesce(isnan(average_rating) OR average_rating < 0 OR average_rating > 100, false) THEN 'bad_rating' END,
    CASE WHEN category IS NULL OR category.name IS NULL THEN 'no_category' END,
    CASE WHEN title IS NULL OR regexp_full_match(title, '\\s*') THEN 'blank_title' END,
    CASE WHEN username IS NULL THEN 'no_author' END], lambda x: x IS NOT NULL) AS reasons
  FROM post_records) WHERE len(reasons) > 0
"""

USER_RECORD_VALIDATION_SQL = """
SELECT id, fetched_at, reasons FROM (
  SELECT id, fetched_at, list_filter([
    CASE WHEN email IS NULL OR NOT regexp_full_match(email, '[^@]+@[^@]+') THEN 'bad_email' END,
    CASE WHEN (latitude IS NULL) <> (longitude IS NULL)
           OR (latitude IS NOT NULL AND NOT (regexp_full_match(latitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                                             AND latitude::DOUBLE BETWEEN -90 AND 90))
           OR (longitude IS NOT NULL AND NOT (regexp_full_match(longitude, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                                              AND longitude::DOUBLE BETWEEN -180 AND 180))
         THEN 'bad_location' END,
    CASE WHEN coalesce(follower_count < 0 OR following_count < 0 OR share_count < 0, false)
         THEN 'negative_counter' END,
    CASE WHEN bio IS NOT NULL AND regexp_full_match(bio, '\\s*') THEN 'blank_bio' END], lambda x: x IS NOT NULL) AS reasons
  FROM user_records) WHERE len(reasons) > 0
"""

LOOKUP_SEED_POSTS_SQL = with_current("""
SELECT r.request_id, r.seed_post_id, c.title, c.video_link, c.category_name
FROM rec_requests r JOIN cur c ON c.id = r.seed_post_id
""")
