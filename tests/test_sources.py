"""Feed pages, legacy literal payloads and CSV round trips on small hand-made rows."""

import datetime
import math
import tempfile


from reelkit.operators.merge import build_merged_table
from reelkit.sources import feed_api, legacy_exports
from reelkit.sources.csv_files import read_csv, write_csv

# Made-up page bodies for the test, including broken ones.
GOOD = '{"status": "success", "page": 1, "posts": [{"id": 7, "title": "caf\\u00e9", "username": " Ann "}, {"id": 2.5}]}'
PAGES = [
    (1, "like", 1, 200, GOOD),
    (2, "view", 1, 200, '{"status": "success", "posts": [{"id": 1}'),
    (3, "view", 2, 500, "<html>oops</html>"),
    (4, "users", 1, 200, '{"status": "success", "users": [{"id": 9, "username": "bo", "isVerified": true}]}'),
    (5, "rating", 1, 200, '{"status": "error", "posts": []}'),
    (6, "view", 3, 200, '{"status": "success", "posts": [{"id": 3}]} trailing'),
    (7, "inspire", 1, 200, '{"status": "success", "posts": []}'),
    (8, "users", 2, 200, '{"status": "success", "posts": [{"id": 1}]}'),
    (9, "like", 1, 200, GOOD),
]


def _pages(spark):
    rows = [(r, f, p, 20, datetime.datetime(2026, 3, 1), s, b) for r, f, p, s, b in PAGES]
    return spark.createDataFrame(rows, "request_id long, feed string, page long, page_size long, "
                                       "requested_at timestamp, http_status int, body string")


def test_page_rejects_and_reasons(spark):
    got = {r.request_id: r.reason for r in feed_api.page_rejects(_pages(spark)).collect()}
    assert got == {2: "parse", 3: "http", 5: "envelope", 6: "parse", 8: "envelope"}


def test_delivered_records(spark):
    rows = sorted(tuple(r) for r in feed_api.delivered_records(_pages(spark)).collect())
    assert rows == [(1, "like", 1, 0, 7, " Ann ", "café"), (1, "like", 1, 1, None, None, None),
                    (4, "users", 1, 0, 9, "bo", None),
                    (9, "like", 1, 0, 7, " Ann ", "café"), (9, "like", 1, 1, None, None, None)]


def test_feed_page_summary(spark):
    got = {r.feed: tuple(r)[1:] for r in feed_api.feed_page_summary(_pages(spark)).collect()}
    assert got["like"] == (2, 2, 4, 1, 1, 0)
    assert got["view"] == (3, 0, 0, 3, 0, 1)
    assert got["users"] == (2, 1, 1, 2, 0, 0)


def test_landing_is_idempotent(spark):
    out = tempfile.mkdtemp(prefix="landing-")
    pages = _pages(spark)
    paths = feed_api.land_feed_pages(spark, pages, out)
    first = spark.read.parquet(paths["posts"]).count(), spark.read.parquet(paths["rejects"]).count()
    feed_api.land_feed_pages(spark, pages, out)
    again = spark.read.parquet(paths["posts"]).count(), spark.read.parquet(paths["rejects"]).count()
    assert first == again == (4, 5)
    users = spark.read.parquet(paths["users"]).collect()
    assert users[0]["isVerified"] is True and users[0]["username"] == "bo"


# Made-up legacy export cells for the test.
LEGACY = [
    (1, "view.csv", "{'id': 7, 'title': \"It's True\", 'upvoted': False, 'slug': None, 'category': {'id': 2}}"),
    (2, "view.csv", "{'id': 8, 'title': 'cut"),
    (3, "view.csv", '{"id": 9, "title": "json", "upvoted": true}'),
    (4, "get_all.csv", "{'id': 10, 'username': 'zed', 'bio': None}"),
    (5, "view.csv", None),
    (6, "view.csv", ""),
    (7, "view.csv", "{'id': 11.0, 'title': None, 'tags': ['a', 'b']}"),
    (8, "view.csv", '{"id": 12, "title": "plain json"}'),
    (9, "view.csv", "['not', 'a', 'dict']"),
    (10, "view.csv", "{'id': 13, 'title': 'big', 'average_rating': 1e400}"),
]


def test_decode_legacy_payloads(spark):
    rows = spark.createDataFrame([(r, f, "success", None, 1, 1000, 1000, p) for r, f, p in LEGACY],
                                 "row_id long, source_file string, status string, message string, page long, "
                                 "page_size long, max_page_size long, payload string")
    got = {r.row_id: tuple(r)[2:] for r in
           legacy_exports.decoded_summary(legacy_exports.decode_payloads(rows)).collect()}
    assert got[1] == (True, 7, None, "It's True")
    assert got[2] == (False, None, None, None)
    assert got[3] == (False, None, None, None)
    assert got[4] == (True, 10, "zed", None)
    assert got[5] == got[6] == got[9] == (False, None, None, None)
    assert got[7] == (True, None, None, None)
    assert got[8] == (True, 12, None, "plain json")
    assert got[10] == (True, 13, None, "big")


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up text values for the test.
    values = ["a,b", 'say "hi"\nnext', "", None, "  pad\t ", "ünï 😀\r\nx", "\\N", '"']
    rows = [(i, v, float("nan") if i == 1 else float(i)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, t string, r double")
    out = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, out)
    back = {r.id: (r.t, r.r) for r in read_csv(spark, out, df.schema).collect()}
    for i, v in enumerate(values):
        assert back[i][0] == v
    assert math.isnan(back[1][1])


def test_merge_counts_repeats_once_and_keeps_flags(spark):
    cat = {"id": 1, "name": "a", "count": 3, "description": "b", "image_url": None}
    base = dict(id=1, feed="view", page=1, fetched_at=datetime.datetime(2026, 3, 1), title=None, username="u",
                video_link="v", comment_count=1, upvote_count=2, view_count=3, exit_count=0, rating_count=0,
                average_rating=float("nan"), share_count=100, upvoted=None, category=cat)
    rows = [dict(base), dict(base), dict(base, feed="like"), dict(base, feed="like", view_count=4)]
    posts = spark.createDataFrame(rows, "id long, feed string, page long, fetched_at timestamp, title string, "
                                        "username string, video_link string, comment_count long, "
                                        "upvote_count long, view_count long, exit_count long, rating_count long, "
                                        "average_rating double, share_count long, upvoted boolean, "
                                        "category struct<id:long,name:string,count:long,description:string,"
                                        "image_url:string>")
    users = spark.createDataFrame([(1, datetime.datetime(2026, 3, 2), "x", None, "viewer", 4, 1, 2, True),
                                   (5, datetime.datetime(2026, 3, 2), "y", "hi", None, None, 0, 0, None)],
                                  "id long, fetched_at timestamp, username string, bio string, role string, "
                                  "share_count long, follower_count long, following_count long, "
                                  "is_verified boolean")
    merged = build_merged_table(posts, users).orderBy("id", "view_count").collect()
    assert len(merged) == 3
    a, b, lonely = merged
    assert (a.view_count, a.in_view, a.in_like, a.share_count_post, a.share_count_user) == (3, True, True, 100, 4)
    assert (b.view_count, b.in_view, b.in_like) == (4, False, True)
    assert (lonely.id, lonely.title, lonely.in_view, lonely.bio) == (5, None, False, "hi")
