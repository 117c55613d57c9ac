"""Read the input tables of a folder by name.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Parquet carries the schema, so nothing is inferred; Catalyst prunes columns and
pushes filters into the scan of each read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "post_records", "user_records", "feed_pages", "legacy_rows",
    "post_activity", "rec_requests", "mood_categories",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))
