"""Feeds of unknown length, and posts gathered from all sources, against plain calculations."""

import json
import tempfile

import pytest

from reelkit.plans import ingest
from reelkit.sources import feed_sync
from reelkit.sources.feed_api import classify_pages
from reelkit.sources.tables import read_table


def expected(responses):
    """Rows of a service that is asked page by page, from its responses as (feed, page, when, request_id, accepted ids)."""
    rows = []
    for feed in {r[0] for r in responses}:
        page = 1
        while tries := sorted(r[2:] for r in responses if r[:2] == (feed, page)):
            for attempts, (_, request_id, ids) in enumerate(tries, 1):
                if ids is not None:
                    rows += [(feed, page, n, request_id, attempts, i) for n, i in enumerate(ids)]
                    break
            page += 1
    return sorted(rows, key=str)


def _responses(pages):
    found = []
    for r in classify_pages(pages).select("feed", "page", "requested_at", "request_id", "body", "reason").collect():
        ids = None
        if r["reason"] is None:
            body = json.loads(r["body"])
            ids = [item.get("id") for item in body["users" if r["feed"] == "users" else "posts"]]
        found.append((r["feed"], r["page"], r["requested_at"], r["request_id"], ids))
    return found


@pytest.mark.parametrize("per_step", [3, 50_000])
def test_same_as_page_by_page_after_a_stop(spark, sf001, per_step):
    pages = read_table(spark, sf001, "feed_pages")
    table = tempfile.mkdtemp(prefix="sync-")
    feed_sync.sync(spark, pages, table, per_step, max_steps=1)
    feed_sync.sync(spark, pages, table, per_step)
    once = sorted(map(tuple, feed_sync.landed(spark, table).collect()), key=str)
    assert once == expected(_responses(pages)) and once
    feed_sync.sync(spark, pages, table, per_step)
    assert sorted(map(tuple, feed_sync.landed(spark, table).collect()), key=str) == once


def test_failed_pages_are_asked_for_again(spark):
    """The responses are made up for the test."""
    schema = "request_id long, feed string, page long, requested_at timestamp, http_status int, body string"
    good = json.dumps({"status": "success", "posts": [{"id": 5}, {}]})
    first = spark.sql("SELECT timestamp'2026-03-01' AS t").first()["t"]
    rows = [(1, "view", 1, first, 500, "no"), (2, "view", 2, first, 200, good), (3, "view", 4, first, 200, good)]
    table = tempfile.mkdtemp(prefix="sync-")
    feed_sync.sync(spark, spark.createDataFrame(rows, schema), table)
    assert [tuple(r) for r in feed_sync.failed_pages(spark, table).collect()] == [("view", 1)]
    assert {r["page"] for r in feed_sync.landed(spark, table).collect()} == {2}
    rows += [(4, "view", 1, first, 200, good), (5, "view", 3, first, 200, good)]
    feed_sync.sync(spark, spark.createDataFrame(rows, schema), table)
    assert feed_sync.failed_pages(spark, table).isEmpty()
    got = sorted((r["page"], r["position"], r["attempts"], r["id"]) for r in feed_sync.landed(spark, table).collect())
    assert [g[:3] for g in got] == [(1, 0, 2), (1, 1, 2), (2, 0, 1), (2, 1, 1), (3, 0, 1), (3, 1, 1), (4, 0, 1), (4, 1, 1)]


def test_posts_of_all_sources(spark, sf001):
    posts = {r["id"]: r for r in ingest.consolidate_posts(spark, sf001).collect()}
    landed = {r["id"] for r in read_table(spark, sf001, "post_records").select("id").distinct().collect()}
    paged = {i for r in _responses(read_table(spark, sf001, "feed_pages")) if r[0] != "users" for i in r[4] or [] if isinstance(i, int)}
    exported = {r["id"] for r in ingest.decode_legacy_payloads(spark, sf001).where("source_file != 'get_all.csv'").collect()} - {None}
    assert set(posts) == landed | paged | exported
    for i, post in posts.items():
        assert post["sources"] == [s for s, ids in (("exports", exported), ("pages", paged), ("records", landed)) if i in ids]
        assert (post["source"] == "exports") == (post["seen_at"] is None) == (post["sources"] == ["exports"])
