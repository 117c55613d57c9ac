"""Jobs that keep tables: a second run adds nothing, new input is added, and frames of earlier runs stay readable."""

import pytest

from reelkit.operators import keyed_table as kt
from reelkit.plans import ingest
from reelkit.session import lasting_dir
from reelkit.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_merged_table_has_one_current_snapshot(spark, sf0001):
    rows = _rows(ingest.build_merged_table(spark, sf0001))
    ingest.build_merged_table(spark, sf0001)
    assert _rows(kt.read_version(spark, f"{lasting_dir(spark, 'merged', sf0001)}/merged")) == rows


def test_pages_without_accepted_posts_can_be_landed_again(spark, tmp_path):
    # Made-up responses: a failed one, then one with a post.
    schema = ("request_id long, feed string, page long, page_size long, requested_at timestamp, http_status int, body string")
    table = str(tmp_path / "feed_pages.parquet")
    spark.createDataFrame([(1, "view", 1, 10, None, 500, "")], schema).write.parquet(table)
    assert ingest.ingest_feed_pages(spark, str(tmp_path)).count() == 0
    spark.createDataFrame([(2, "view", 1, 10, None, 200, '{"status": "success", "posts": [{"id": 5}]}')],
                          schema).write.mode("append").parquet(table)
    for _ in range(2):
        assert [(r.request_id, r.id) for r in ingest.ingest_feed_pages(spark, str(tmp_path)).collect()] == [(2, 5)]
