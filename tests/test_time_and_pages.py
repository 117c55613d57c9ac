"""Creation-time parsing and page-range planning of the feed page source."""

import datetime

from pyspark.sql import functions as F

from reelkit.functions.time import parse_created_text, utc_day
from reelkit.sources.paged_feed import FeedPageReader


def test_parse_created_text(spark):
    # Made-up creation-time values for the test.
    values = ["2026-03-27T02:16:57Z", "2026-03-27 02:16:57", "1774577817", "0", "2026-03-27T02:16:57+01:00",
              "27/03/2026", "", "253402300799", "9223372036855", "2026-02-30 00:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ts for r in df.select(parse_created_text(F.col("t")).alias("ts")).collect()]
    want = datetime.datetime(2026, 3, 27, 2, 16, 57)
    assert got[0] == want and got[1] == want and got[2] == want
    assert got[3] == datetime.datetime(1970, 1, 1)
    assert got[4] is None and got[5] is None and got[6] is None
    assert got[7] == datetime.datetime(9999, 12, 31, 23, 59, 59) and got[8] is None and got[9] is None


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(datetime.datetime(2026, 3, 1, 23, 30),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = df.select(F.to_utc_timestamp("ts", "America/Los_Angeles").alias("ts"))
        assert shifted.select(utc_day(F.col("ts")).alias("d")).first().d == datetime.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_page_ranges():
    reader = FeedPageReader({"feeds": "view,users", "pages_per_partition": "4", "last_page.view": "10",
                             "last_page.users": "3"})
    ranges = [(p.feed, p.first, p.last) for p in reader.partitions()]
    assert ranges == [("view", 1, 4), ("view", 5, 8), ("view", 9, 10), ("users", 1, 3)]


def test_only_complete_json_bodies_pass(spark):
    from reelkit.sources.feed_api import is_complete_json

    # Bodies damaged on purpose.
    whole = ['{"a": [1, "]"]}', ' {} \n', '{"é": "\\u00e9,0]"}']
    broken = ['{"a": 1} x', '{"a": 1}, {}', '{"a": 1}] x', '{"a": 1}, 1] x', '{"a": 1},', '{"a": 1', '', None]
    rows = spark.createDataFrame([(b, b in whole) for b in whole + broken], "body string, want boolean")
    assert [r.body for r in rows.where(is_complete_json(rows.body) != rows.want).collect()] == []
