"""Flatten landed post records, merge the four feeds and attach users.

The feed merge is one aggregation: the feeds are already a single table with
a ``feed`` column, so grouping on the sixteen merge fields gives one row per
distinct field tuple (null equals null and NaN equals NaN in Spark grouping)
with a membership flag per feed. That is one shuffle, instead of a chain of
three null-safe full outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.text import join_text
from reelkit.operators.current import current_users
from reelkit.operators.relational import drop_columns, flatten_structs, join_with_suffixes
from reelkit.sources.feed_api import POST_FEEDS

FLAT_POST_COLUMNS = [
    "id", "feed", "page", "fetched_at", "title", "username", "video_link", "comment_count", "upvote_count",
    "view_count", "exit_count", "rating_count", "average_rating", "share_count", "upvoted",
    "category_id", "category_name", "category_count", "category_description",
]

# The sixteen fields shared by the four post feeds.
MERGE_KEYS = [
    "id", "title", "comment_count", "upvote_count", "view_count", "exit_count", "rating_count",
    "average_rating", "share_count", "upvoted", "category_name", "category_count",
    "category_description", "username", "category_id", "video_link",
]

USER_FIELDS = ["bio", "role", "share_count", "follower_count", "following_count", "is_verified"]

MERGED_COLUMNS = [
    "id", "title", "username", "video_link", "comment_count", "upvote_count", "view_count", "exit_count",
    "rating_count", "average_rating", "share_count_post", "upvoted", "category_id", "category_name",
    "category_count", "category_description", "in_view", "in_like", "in_inspire", "in_rating", "bio", "role",
    "share_count_user", "follower_count", "following_count", "is_verified",
]


def flatten_post_records(records: DataFrame) -> DataFrame:
    """Category fields as columns; unused fields dropped; all values unchanged."""
    cat = [F.col(f"category.{f}").alias(f"category_{f}") for f in ("id", "name", "count", "description")]
    kept = [c for c in FLAT_POST_COLUMNS if not c.startswith("category_")]
    return records.select(*kept, *cat).select(*FLAT_POST_COLUMNS)


def merge_feeds(flat: DataFrame, feeds: tuple[str, ...] = POST_FEEDS, multiply_repeats: bool = False) -> DataFrame:
    """One row per distinct merge-field tuple, with ``in_<feed>`` membership flags.

    With ``multiply_repeats`` a tuple instead appears as many times as a chain
    of full outer joins of the feeds would produce: the product over the
    feeds of its number of copies there (at least one).
    """
    flags = [F.max(F.col("feed") == F.lit(f)).alias(f"in_{f}") for f in feeds]
    if not multiply_repeats:
        return flat.groupBy(*MERGE_KEYS).agg(*flags)
    copies = [F.greatest(F.count(F.when(F.col("feed") == F.lit(f), 1)), F.lit(1)).alias(f"_n_{f}") for f in feeds]
    grouped = flat.groupBy(*MERGE_KEYS).agg(*flags, *copies)
    times = F.lit(1)
    for f in feeds:
        times = times * F.col(f"_n_{f}")
    return (grouped.withColumn("_copy", F.explode(F.sequence(F.lit(1), times.cast("int"))))
            .drop("_copy", *[f"_n_{f}" for f in feeds]))


def attach_users(posts: DataFrame, users: DataFrame, post_key: str = "id", user_key: str = "id") -> DataFrame:
    """Full outer pairing of post rows and user rows on ``user_key`` = ``post_key``.

    The default pairs user ids with post ids; ``post_key="username"`` with
    ``user_key="username"`` attaches each post's author instead. ``users``
    has one row per key. The full outer join is written as a left join (AQE
    can split a skewed post key) plus the user rows whose key has no post,
    found by an anti join against the distinct post keys; on those rows
    ``id`` is the user's id.
    """
    u = users.select(F.col(user_key).alias("_ukey"), F.col("id").alias("_uid"),
                     *[F.col(c) for c in USER_FIELDS if c != "share_count"],
                     F.col("share_count").alias("share_count_user"))
    p = posts.withColumnRenamed("share_count", "share_count_post")
    with_user = p.join(u, p[post_key] == u["_ukey"], "left").drop("_ukey", "_uid")
    post_keys = posts.select(F.col(post_key).alias("_pkey")).where(F.col("_pkey").isNotNull()).distinct()
    lonely = (u.join(post_keys, u["_ukey"] == post_keys["_pkey"], "left_anti")
              .drop("_ukey").withColumnRenamed("_uid", "id"))
    for f in POST_FEEDS:
        lonely = lonely.withColumn(f"in_{f}", F.lit(False))
    merged = with_user.unionByName(lonely, allowMissingColumns=True)
    return merged.select(*MERGED_COLUMNS).fillna(False, subset=[f"in_{f}" for f in POST_FEEDS])


def build_merged_table(post_records: DataFrame, user_records: DataFrame, multiply_repeats: bool = False,
                       post_key: str = "id", user_key: str = "id") -> DataFrame:
    """The merged table: distinct feed tuples with flags, paired with the current user record."""
    merged_posts = merge_feeds(flatten_post_records(post_records), multiply_repeats=multiply_repeats)
    users = current_users(user_records, list(dict.fromkeys(USER_FIELDS + ([user_key] if user_key != "id" else []))))
    return attach_users(merged_posts, users, post_key, user_key)


EXPORT_FILES = {"view.csv": "view", "liked.csv": "like", "inspire.csv": "inspire", "rating.csv": "rating"}
EXPORT_USER_FILE = "get_all.csv"
EXPORT_USER_FIELDS = ["id", "first_name", "bio", "role", "share_count", "follower_count", "following_count"]


def merge_exports(records: DataFrame) -> DataFrame:
    """The merged table of old export records: distinct post tuples with file flags, paired with distinct users.

    Users pair with the posts of the same id, null with null; every matching pair gives a row, and
    unmatched rows of both sides stay.
    """
    is_user = F.col("source_file") == EXPORT_USER_FILE
    feed = F.create_map(*[F.lit(x) for pair in EXPORT_FILES.items() for x in pair])[F.col("source_file")]
    flat = drop_columns(flatten_structs(records.where(~is_user).withColumn("feed", feed)),
                        ["row_id", "source_file", "first_name", "bio", "role", "follower_count", "following_count"])
    users = records.where(is_user).select(*EXPORT_USER_FIELDS).distinct()
    merged = join_with_suffixes(merge_feeds(flat), users, ["id"], "full", ("_post", "_user"), null_safe=True)
    columns = [c for c in MERGED_COLUMNS if c != "is_verified"]
    columns.insert(columns.index("bio"), "first_name")
    flags = [f"in_{f}" for f in POST_FEEDS]
    return merged.select(*columns).fillna(False, subset=flags)


def engagement_score(comment="comment_count", upvote="upvote_count", view="view_count",
                     share="share_count_user"):
    """comments + upvotes + views + shares, each null counted as 0, as double."""
    parts = [F.coalesce(F.col(c), F.lit(0)) for c in (comment, upvote, view, share)]
    return (parts[0] + parts[1] + parts[2] + parts[3]).cast("double")


def prepare_features(merged: DataFrame, null_text: str = "nan") -> DataFrame:
    """Engagement score and text summary (title, bio, category name and description) per merged row."""
    return merged.select(
        "id", "username", "title", engagement_score().alias("engagement_score"),
        join_text(F.col("title"), F.col("bio"), F.col("category_name"), F.col("category_description"),
                  null_text=null_text).alias("metadata"))
