"""Keyed tables that are kept as versions below one folder.

Version ``n`` is the state after batch ``n``; a version counts once its
``_SUCCESS`` file is there, so a batch that was broken off leaves the last
state as it was. Superseded versions are kept, so that frames which read them
stay usable.

Tables that are fed in batches (:func:`upsert`, :func:`append`) deal their rows
to buckets by a hash of their key. Their ``_SUCCESS`` file lists the folders that
hold each bucket. A batch reads and writes the buckets of its own keys only, and
the new list points to the earlier folders for all others. Each attempt at a
batch writes a folder of its own and replaces the list in one step. Merges are
written so that merging a batch twice gives the same state, which makes replays
harmless.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkit.session import list_children, path_exists, read_small_file, replace_file

# A bucket spread over more folders than this is written together by the next append.
MOST_FOLDERS = 16


@dataclass(frozen=True)
class BucketList:
    """What a version of a bucketed table holds: its key, the number of buckets, and the buckets in each folder."""

    key: list[str]
    count: int
    schema: dict
    folders: dict[str, list[int]]

    def without(self, buckets: Collection[int]) -> dict[str, list[int]]:
        """The folders and their buckets, except for the given ones."""
        left = {folder: [b for b in held if b not in buckets] for folder, held in self.folders.items()}
        return {folder: held for folder, held in left.items() if held}


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    versions = []
    for name in list_children(spark, table):
        if name.startswith("version=") and path_exists(spark, f"{table}/{name}/_SUCCESS"):
            versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def _latest(spark: SparkSession, table: str, below: int | None) -> int | None:
    begun = sorted((int(name.split("=", 1)[1]) for name in list_children(spark, table) if name.startswith("version=")),
                   reverse=True)
    return next((v for v in begun if (below is None or v < below) and path_exists(spark, f"{table}/version={v}/_SUCCESS")),
                None)


def bucket_list(spark: SparkSession, table: str, below: int | None = None) -> BucketList | None:
    """The bucket list of the latest committed version, or None if there is none or it is a plain snapshot."""
    version = _latest(spark, table, below)
    text = "" if version is None else read_small_file(spark, f"{table}/version={version}/_SUCCESS")
    return BucketList(**json.loads(text)) if text else None


def _read_buckets(spark: SparkSession, table: str, held: BucketList, only: Collection[int] | None = None) -> DataFrame:
    schema = StructType.fromJson(held.schema)
    paths = [f"{table}/{folder}/bucket={b}" for folder, buckets in held.folders.items() for b in buckets
             if only is None or b in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_version(spark: SparkSession, table: str, below: int | None = None) -> DataFrame | None:
    """The rows of the latest committed version (below version ``below`` when given), or None."""
    version = _latest(spark, table, below)
    if version is None:
        return None
    held = bucket_list(spark, table, version + 1)
    return spark.read.parquet(f"{table}/version={version}") if held is None else _read_buckets(spark, table, held)


def read_matching(spark: SparkSession, table: str, batch: DataFrame, below: int | None = None) -> DataFrame | None:
    """The rows of those buckets that the keys of ``batch`` fall into; None if the table has no version yet.

    At most one number per bucket reaches the driver.
    """
    held = bucket_list(spark, table, below)
    if held is None:
        return read_version(spark, table, below)
    hit = {row[0] for row in batch.select(_bucket(held.key, held.count)).distinct().collect()}
    return _read_buckets(spark, table, held, hit)


def next_batch(spark: SparkSession, table: str) -> int:
    """The number after the last committed version."""
    return max(committed_versions(spark, table), default=-1) + 1


def new_version(spark: SparkSession, table: str) -> str:
    """The folder for a version after all that were begun, committed or not."""
    begun = [int(name.split("=", 1)[1]) for name in list_children(spark, table) if name.startswith("version=")]
    return f"{table}/version={max(begun, default=-1) + 1}"


def commit(spark: SparkSession, version: str) -> None:
    """Make a version of several tables, all written, the current one."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, True).close()


def replace(table: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the new current snapshot of ``table`` and read them back."""
    path = new_version(rows.sparkSession, table)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _bucket(key: list[str], count: int) -> Column:
    """The bucket of a row. It is also the partition that ``repartition(count, *key)`` sends the row to."""
    return F.pmod(F.hash(*key), F.lit(count)).alias("bucket")


def _write_buckets(rows: DataFrame, key: list[str], count: int, path: str) -> list[int]:
    """Write rows as one folder per bucket, each by one task, and return the buckets that got any."""
    (rows.repartition(count, *key).withColumn("bucket", _bucket(key, count))
     .write.partitionBy("bucket").parquet(path))
    return sorted(int(name.split("=", 1)[1]) for name in list_children(rows.sparkSession, path) if name.startswith("bucket="))


def _commit_buckets(spark: SparkSession, table: str, batch_id: int, held: BucketList) -> None:
    replace_file(spark, f"{table}/version={batch_id}/_SUCCESS", json.dumps(asdict(held)))


def _bucket_count(spark: SparkSession) -> int:
    """New tables get as many buckets as the session has shuffle partitions; a table keeps its number."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def upsert(spark: SparkSession, table: str, batch_id: int, batch: DataFrame,
           merge: Callable[[DataFrame | None, DataFrame], DataFrame], key: list[str]) -> DataFrame:
    """Merge ``batch`` into the state before ``batch_id``, commit it as version ``batch_id`` and read it.

    ``merge`` gets the stored rows of the touched buckets (None for a new table) and the batch. Rows that it
    merges with each other must agree in all columns of ``key``.
    """
    attempt = f"version={batch_id}/{uuid.uuid4().hex[:12]}"
    held = bucket_list(spark, table, batch_id)
    if held is None:
        merged, count, kept = merge(read_version(spark, table, batch_id), batch), _bucket_count(spark), {}
    else:
        # The batch is stored first: this tells its buckets and keeps it from being computed twice.
        count = held.count
        hit = _write_buckets(batch, key, count, f"{table}/{attempt}/batch")
        update = spark.read.schema(batch.schema).parquet(f"{table}/{attempt}/batch").select(batch.columns)
        merged, kept = merge(_read_buckets(spark, table, held, hit), update), held.without(hit)
    written = _write_buckets(merged, key, count, f"{table}/{attempt}/rows")
    now = BucketList(key, count, merged.schema.jsonValue(), kept | {f"{attempt}/rows": written})
    _commit_buckets(spark, table, batch_id, now)
    return _read_buckets(spark, table, now)


def append(spark: SparkSession, table: str, batch_id: int, rows: DataFrame, key: list[str]) -> None:
    """Add rows that the table doesn't hold yet as version ``batch_id``; stored rows stay where they are.

    Only buckets spread over more than ``MOST_FOLDERS`` folders are written anew.
    """
    attempt = f"version={batch_id}/{uuid.uuid4().hex[:12]}"
    held = bucket_list(spark, table, batch_id) or BucketList(key, _bucket_count(spark), rows.schema.jsonValue(), {})
    written = _write_buckets(rows, key, held.count, f"{table}/{attempt}/rows")
    now = BucketList(key, held.count, held.schema, held.folders | {f"{attempt}/rows": written})
    spread = Counter(b for buckets in now.folders.values() for b in buckets)
    crowded = {b for b, folders in spread.items() if folders > MOST_FOLDERS}
    if crowded:
        joined = _write_buckets(_read_buckets(spark, table, now, crowded), key, now.count, f"{table}/{attempt}/joined")
        now = BucketList(key, now.count, now.schema, now.without(crowded) | {f"{attempt}/joined": joined})
    _commit_buckets(spark, table, batch_id, now)
