"""Cut long lineages with tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelkit.session import work_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then restart from the files when executors are lost, and a
    table that is used several times is computed once.
    """
    path = work_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
