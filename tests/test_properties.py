"""Properties: unit-length weights, symmetric cosine, partition-independent results, feature rules."""

import datetime

import pytest
from pyspark.sql import functions as F
from reelkit.operators.current import current_posts
from reelkit.operators.merge import build_merged_table, prepare_features
from reelkit.sources.tables import read_table


def test_current_posts_do_not_depend_on_partitioning(spark, odd):
    records = read_table(spark, odd, "post_records")
    # Rows are compared as text so that NaN ratings compare equal.
    a = sorted(repr(tuple(r)) for r in current_posts(records.repartition(1)).collect())
    b = sorted(repr(tuple(r)) for r in
               current_posts(records.repartition(13, "feed").sortWithinPartitions(F.rand(3))).collect())
    assert a == b


def _post(**kw):
    row = dict(id=1, feed="view", page=1, fetched_at=datetime.datetime(2026, 3, 1), title=None, username="u",
               video_link="v", comment_count=1, upvote_count=2, view_count=3, exit_count=0, rating_count=0,
               average_rating=50.0, share_count=100, upvoted=True,
               category={"id": 1, "name": "a", "count": 3, "description": "b", "image_url": None})
    row.update(kw)
    return row


POST_SCHEMA = ("id long, feed string, page long, fetched_at timestamp, title string, username string, "
               "video_link string, comment_count long, upvote_count long, view_count long, exit_count long, "
               "rating_count long, average_rating double, share_count long, upvoted boolean, "
               "category struct<id:long,name:string,count:long,description:string,image_url:string>")
USER_SCHEMA = ("id long, fetched_at timestamp, username string, bio string, role string, share_count long, "
               "follower_count long, following_count long, is_verified boolean")


def test_engagement_uses_the_attached_user_shares_and_nan_text(spark):
    posts = spark.createDataFrame([_post(), _post(id=2, view_count=-1, comment_count=None)], POST_SCHEMA)
    users = spark.createDataFrame([(1, datetime.datetime(2026, 3, 1), "x", None, None, 4, 0, 0, None)], USER_SCHEMA)
    feats = {r.id: r for r in prepare_features(build_merged_table(posts, users)).collect()}
    assert feats[1].engagement_score == 10.0
    assert feats[1].metadata == "nan nan a b"
    assert feats[2].engagement_score == 1.0  # null comments as 0, -1 views kept, no user shares


def test_merge_can_multiply_repeats_like_chained_joins(spark):
    # A row twice in one feed and three times in another gives six rows.
    rows = [_post(feed="view")] * 2 + [_post(feed="like")] * 3
    posts = spark.createDataFrame(rows, POST_SCHEMA)
    users = spark.createDataFrame([], USER_SCHEMA)
    assert build_merged_table(posts, users).count() == 1
    assert build_merged_table(posts, users, multiply_repeats=True).count() == 6


def test_attach_users_by_author_handle(spark):
    posts = spark.createDataFrame([_post(id=7, username="ann")], POST_SCHEMA)
    users = spark.createDataFrame([(3, datetime.datetime(2026, 3, 1), "ann", "hi", None, 4, 0, 0, None)], USER_SCHEMA)
    row = build_merged_table(posts, users, post_key="username", user_key="username").collect()
    assert len(row) == 1 and row[0].id == 7 and row[0].bio == "hi" and row[0].share_count_user == 4
