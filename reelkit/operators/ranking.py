"""Top-k helpers.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a k-row merge (``TakeOrderedAndProject``); the rank is then
numbered over those k rows only. A per-group top-k uses ``row_number`` over a
partitioned window with the filter next to it, which Spark turns into a
``WindowGroupLimit`` applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_as_zero(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0))


def missing_last(col: str) -> Column:
    """1 for null or NaN, else 0: sorts missing numbers after every number."""
    c = F.col(col)
    return F.when(c.isNull() | F.isnan(c), F.lit(1)).otherwise(F.lit(0))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``rank_col``."""
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def collect_bounded(df: DataFrame, bound: int, what: str) -> list:
    """Collect a result that is small by construction, checking the bound.

    Used only for lists whose size is fixed by the query (a top-six list, a
    pool of at most 24 posts), never for data that grows with the input.
    """
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"{what} holds more than {bound} rows")
    return rows
