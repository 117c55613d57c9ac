"""Written outputs: JSON result arrays and the quarantine of undecodable export rows."""

import subprocess
import sys
from pathlib import Path

import json
import tempfile
from reelkit.sources import legacy_exports


def test_undecodable_rows_are_quarantined_with_payload(spark):
    # Made-up export cells for the test: one good, one truncated.
    rows = spark.createDataFrame(
        [(1, "view.csv", "success", None, 1, 10, 10, "{'id': 5, 'title': 'ok'}"),
         (2, "view.csv", "success", None, 1, 10, 10, "{'id': 6, 'title': 'cut")],
        "row_id long, source_file string, status string, message string, page long, page_size long, "
        "max_page_size long, payload string")
    paths = legacy_exports.land_legacy_rows(rows, tempfile.mkdtemp(prefix="legacy-"))
    bad = spark.read.parquet(paths["quarantine"]).collect()
    assert [(r.row_id, r.payload) for r in bad] == [(2, "{'id': 6, 'title': 'cut")]
    good = spark.read.parquet(paths["records"]).collect()
    assert [(r.row_id, r.id, r.title, r.source_file) for r in good] == [(1, 5, "ok", "view.csv")]


def test_tables_are_stored_in_a_session_without_a_checkpoint_folder(sf0001):
    code = f"""
from pyspark.sql import SparkSession
from reelkit.plans import upserts
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert upserts.current_users_upsert(spark, {sf0001!r}).count() > 0
"""
    subprocess.run([sys.executable, "-c", code], check=True, cwd=Path(__file__).parent.parent)
