"""Feed API page responses: accept or reject pages, and land their records.

A page response is accepted when its HTTP status is 200, its body is one
complete JSON object whose ``status`` is ``'success'``, and it holds an array
named ``posts`` (post feeds) or ``users`` (the user feed). Bodies are parsed
once into Spark's VARIANT type; a second check confirms that nothing but white
space follows the first JSON value, which the VARIANT parser does not verify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.session import path_exists

POST_FEEDS = ("view", "like", "inspire", "rating")
USER_FEED = "users"

CATEGORY_TYPE = "struct<id:bigint,name:string,count:bigint,description:string,image_url:string>"
BASE_TOKEN_TYPE = "struct<address:string,name:string,symbol:string,image_url:string>"

# Declared record schemas, in the API's own field names.
POST_RECORD_FIELDS = [
    ("id", "bigint"), ("title", "string"), ("slug", "string"), ("identifier", "string"),
    ("username", "string"), ("first_name", "string"), ("last_name", "string"), ("picture_url", "string"),
    ("video_link", "string"), ("thumbnail_url", "string"), ("gif_thumbnail_url", "string"),
    ("comment_count", "bigint"), ("upvote_count", "bigint"), ("view_count", "bigint"),
    ("exit_count", "bigint"), ("rating_count", "bigint"), ("average_rating", "double"),
    ("share_count", "bigint"), ("upvoted", "boolean"), ("bookmarked", "boolean"), ("following", "boolean"),
    ("is_locked", "boolean"), ("created_at", "string"), ("category", CATEGORY_TYPE),
    ("baseToken", BASE_TOKEN_TYPE), ("contract_address", "string"), ("chain_id", "string"),
    ("chart_url", "string"), ("post_summary", "array<string>"),
]

USER_RECORD_FIELDS = [
    ("id", "bigint"), ("username", "string"), ("first_name", "string"), ("last_name", "string"),
    ("email", "string"), ("bio", "string"), ("role", "string"), ("share_count", "bigint"),
    ("follower_count", "bigint"), ("following_count", "bigint"), ("is_verified", "boolean"),
    ("profile_url", "string"), ("website_url", "string"), ("instagram-url", "string"),
    ("youtube_url", "string"), ("tictok_url", "string"), ("referral_code", "string"),
    ("has_wallet", "boolean"), ("last_login", "string"), ("is_online", "boolean"),
    ("latitude", "string"), ("longitude", "string"), ("isVerified", "boolean"),
]


def is_complete_json(body: Column) -> Column:
    """True when the text is exactly one JSON value, with nothing but white space around it.

    As the only element of an array it must give a length of one, and of two with another element after it: the
    length counts elements up to the first closing bracket, so text that closes the array early gives one number twice.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


def _list_name(feed: Column) -> Column:
    return F.when(feed == USER_FEED, F.lit("users")).otherwise(F.lit("posts"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``reason`` (null when accepted) and ``items`` (the record array).

    reason is ``http`` for a status other than 200, ``parse`` when the body
    is not one complete JSON object, and ``envelope`` when its status is not
    ``'success'`` or the expected array is missing.
    """
    v = F.try_parse_json(F.col("body"))
    parsed = pages.withColumn("_v", F.when(F.col("http_status") == 200, v))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    complete = is_object & is_complete_json(F.col("body"))
    listed = F.when(F.col("feed") == USER_FEED, F.try_variant_get("_v", "$.users", "variant")).otherwise(
        F.try_variant_get("_v", "$.posts", "variant"))
    is_array = F.coalesce(F.schema_of_variant(listed).startswith("ARRAY"), F.lit(False))
    ok_status = F.coalesce(F.try_variant_get("_v", "$.status", "string") == "success", F.lit(False))
    reason = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http"))
              .when(~complete, F.lit("parse"))
              .when(~(ok_status & is_array), F.lit("envelope")))
    return (parsed.withColumn("reason", reason)
            .withColumn("items", F.when(F.col("reason").isNull(),
                                        F.try_variant_get(listed, "$", "array<variant>")))
            .drop("_v"))


def page_rejects(pages: DataFrame) -> DataFrame:
    """Rejected page responses with the reason."""
    return (classify_pages(pages).where(F.col("reason").isNotNull())
            .select("request_id", "feed", "page", "http_status", "reason"))


def _field(item: Column, name: str, dtype: str) -> Column:
    path = f"$.{name}" if name.replace("_", "").isalnum() else f"$['{name}']"
    return F.try_variant_get(item, path, dtype)


def integer_field(item: Column, name: str) -> Column:
    """The field as bigint when it is a JSON integer, else null."""
    raw = F.try_variant_get(item, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(raw) == "BIGINT", F.try_variant_get(raw, "$", "bigint"))


def delivered_items(pages: DataFrame) -> DataFrame:
    """One row per element of an accepted page: request_id, feed, page, position, item."""
    accepted = classify_pages(pages).where(F.col("reason").isNull())
    return accepted.select("request_id", "feed", "page",
                           F.posexplode("items").alias("position", "item"))


def delivered_records(pages: DataFrame) -> DataFrame:
    """request_id, feed, page, position, id, username, title of every delivered record."""
    items = delivered_items(pages)
    return items.select(
        "request_id", "feed", "page", F.col("position").cast("int").alias("position"),
        integer_field(F.col("item"), "id").alias("id"),
        _field(F.col("item"), "username", "string").alias("username"),
        F.when(F.col("feed") != USER_FEED, _field(F.col("item"), "title", "string")).alias("title"))


def typed_records(items: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Items expanded to the declared record fields, field by field.

    Extracting each field on its own keeps a record whose one field has an
    unexpected type: only that field becomes null.
    """
    cols = []
    for name, dtype in fields:
        col = integer_field(F.col("item"), name) if dtype == "bigint" and name == "id" else \
            _field(F.col("item"), name, dtype)
        cols.append(col.alias(name))
    return items.select("request_id", "feed", "page", F.col("position").cast("int").alias("position"), *cols)


def page_records(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Post records, user records and rejected pages of raw responses.

    Records have the API's fields, the page's ``feed`` and ``page``, and its request time as ``fetched_at``;
    those without an integer id are left out. Rejected pages keep all columns and have a ``reason``.
    """
    classified = classify_pages(pages)
    items = classified.where(F.col("reason").isNull()).select(
        F.struct("request_id", "feed", "page", F.col("requested_at").alias("fetched_at")).alias("of"),
        F.posexplode("items").alias("position", "item"))

    def records(wanted: Column, fields: list[tuple[str, str]]) -> DataFrame:
        typed = [(integer_field(F.col("item"), name) if name == "id" else _field(F.col("item"), name, dtype)).alias(name)
                 for name, dtype in fields]
        return items.where(wanted).select("of.*", "position", *typed).where(F.col("id").isNotNull())

    is_user = F.col("of.feed") == USER_FEED
    return (records(~is_user, POST_RECORD_FIELDS), records(is_user, USER_RECORD_FIELDS),
            classified.where(F.col("reason").isNotNull()).drop("items"))


def landed_schema(fields: list[tuple[str, str]], partitioned: bool = False) -> str:
    """DDL of a landed record table (``feed`` last when it is the partition column)."""
    cols = ["request_id bigint"] + ([] if partitioned else ["feed string"]) + ["page bigint", "position int"]
    cols += [f"`{name}` {dtype}" for name, dtype in fields]
    if partitioned:
        cols.append("feed string")
    return ", ".join(cols)


def land_feed_pages(spark: SparkSession, pages: DataFrame, out_dir: str) -> dict[str, str]:
    """Land page responses below ``out_dir``; already processed request ids add nothing.

    Writes ``posts`` (partitioned by feed), ``users`` and ``rejects`` (with the
    reason) as Parquet, appending. Returns the three paths.
    """
    paths = {k: f"{out_dir.rstrip('/')}/{k}" for k in ("posts", "users", "rejects")}
    done = None
    for path in paths.values():
        if path_exists(spark, path):
            # Read without partition columns, as a table without rows has none yet.
            ids = (spark.read.schema(pages.select("request_id").schema).option("recursiveFileLookup", "true")
                   .parquet(path))
            done = ids if done is None else done.unionByName(ids)
    fresh = pages if done is None else pages.join(done.distinct(), "request_id", "left_anti")
    classified = classify_pages(fresh).cache()
    try:
        (classified.where(F.col("reason").isNotNull())
         .select("request_id", "feed", "page", "http_status", "requested_at", "reason", "body")
         .write.mode("append").parquet(paths["rejects"]))
        items = classified.where(F.col("reason").isNull()).select(
            "request_id", "feed", "page", F.posexplode("items").alias("position", "item"))
        (typed_records(items.where(F.col("feed") != USER_FEED), POST_RECORD_FIELDS)
         .write.mode("append").partitionBy("feed").parquet(paths["posts"]))
        (typed_records(items.where(F.col("feed") == USER_FEED), USER_RECORD_FIELDS)
         .write.mode("append").parquet(paths["users"]))
    finally:
        classified.unpersist()
    return paths


def feed_page_summary(pages: DataFrame) -> DataFrame:
    """Per feed: requests, accepted pages, records delivered, distinct and repeated pages, HTTP failures."""
    classified = classify_pages(pages).select(
        "feed", "page", "http_status", F.col("reason").isNull().alias("ok"),
        F.when(F.col("reason").isNull(), F.size("items")).alias("n"))
    return (classified.groupBy("feed")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("ok"), 1)).alias("accepted"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
                 F.countDistinct("page").alias("distinct_pages"),
                 F.count(F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), 1))
                 .alias("failed_http"))
            .select("feed", "requests", "accepted", "records", "distinct_pages",
                    (F.col("requests") - F.col("distinct_pages")).alias("repeated_requests"), "failed_http"))
