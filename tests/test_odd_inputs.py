"""Inputs at the edge of what is accepted: exact limits, escapes, digits and restarts."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from reelkit.functions.time import parse_created_text
from reelkit.operators.activity import approx_distinct_viewers
from reelkit.operators.upserts import fingerprint
from reelkit.plans import profile
from reelkit.sources.legacy_exports import literal_to_json


def test_digits_may_have_leading_zeros_but_no_line_break(spark):
    texts = spark.createDataFrame([("00001772323200",), ("1772323200",), ("1772323200\n",), ("0",)], "t string")
    got = [r[0] for r in texts.select(F.unix_seconds(parse_created_text(F.col("t")))).collect()]
    assert got == [1772323200, 1772323200, None, 0]


def test_versions_differ_by_microseconds(spark):
    at = datetime.datetime(2026, 3, 1, 0, 0, 0, 1)
    rows = spark.createDataFrame([(1, at), (1, at.replace(microsecond=2))], "id long, fetched_at timestamp")
    assert rows.select(fingerprint(rows)).distinct().count() == 2


def test_half_of_an_escaped_emoji_is_not_decoded():
    assert literal_to_json("{'title': 'x\\ud83d'}") is None
    assert literal_to_json("{'title': 'x'}") == '{"title": "x"}'


def test_a_hundred_viewers_are_counted_exactly(spark):
    events = spark.range(200_000).select(F.lit("view").alias("action"), (F.col("id") % 2000).alias("post_id"),
                                         F.concat(F.lit("viewer"), "id").alias("user_handle"))
    counts = approx_distinct_viewers(events).groupBy("viewers").count().collect()
    assert [tuple(r) for r in counts] == [(100.0, 2000)]


def _event(number: int, received: datetime.datetime):
    return (number, 1, "a", 7, "view", None, 10, "web", datetime.datetime(2026, 3, 1, 0, 30), received)


def test_every_post_record_is_accepted_or_quarantined(spark, sf0001):
    accepted, quarantined = profile.accepted_post_records(spark, sf0001)
    records = spark.read.parquet(f"{sf0001}/post_records.parquet")
    assert accepted.count() + quarantined.count() == records.count()
    assert quarantined.where("size(reasons) = 0").isEmpty() and "reasons" not in accepted.columns
