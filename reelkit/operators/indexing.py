"""Dense 0-based indexes of distinct keys, computed on the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.session import ensure_checkpoint_dir


def dense_index(df: DataFrame, column: str, index_col: str = "idx") -> DataFrame:
    """Distinct non-null values of ``column`` numbered 0..n-1: (column, index_col).

    Works like ``zipWithIndex``: each partition's count is collected (one
    number per partition, not per key), turned into offsets, and added to the
    position of each key inside its partition. The numbered keys are
    checkpointed to the shared checkpoint folder, so a lost executor cannot
    renumber them after the offsets were taken.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = (df.select(column).where(F.col(column).isNotNull()).distinct()
            .select(column, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
            .checkpoint(eager=True))
    parts = sorted((r["_p"], r["n"], r["m0"]) for r in
                   keys.groupBy("_p").agg(F.count(F.lit(1)).alias("n"), F.min("_m").alias("m0")).collect())
    offsets, total = [], 0
    for p, n, m0 in parts:
        offsets.append((p, total - m0))
        total += n
    spark = df.sparkSession
    shift = spark.createDataFrame(offsets or [(0, 0)], "_p int, _shift long")
    # One row per partition of the input: a bounded broadcast.
    return keys.join(F.broadcast(shift), "_p").select(column, (F.col("_m") + F.col("_shift")).alias(index_col))
