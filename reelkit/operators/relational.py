"""Generic relational helpers: flattening, deny-list drops, suffixed joins, value counts."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Expand nested struct columns recursively into top-level columns.

    ``category.name`` becomes ``category_name``; arrays and maps stay whole.
    The result is a single projection, so Catalyst prunes unused leaves at
    the scan.
    """
    cols = []

    def walk(dtype: T.DataType, path: list[str]) -> None:
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                walk(field.dataType, path + [field.name])
        else:
            ref = F.col(".".join(f"`{p}`" for p in path))
            cols.append(ref.alias(sep.join(path)))

    for field in df.schema.fields:
        walk(field.dataType, [field.name])
    return df.select(*cols)


def drop_columns(df: DataFrame, names: list[str], strict: bool = False) -> DataFrame:
    """Drop ``names``; absent names are ignored unless ``strict``."""
    if strict:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise ValueError(f"columns not found: {missing}")
    return df.drop(*names)


def join_with_suffixes(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = False) -> DataFrame:
    """Equi-join on ``on``; other columns present on both sides get the suffixes.

    With ``null_safe`` null keys match each other.
    """
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lx, ry = suffixes
    new_left = [f"{c}{lx}" if c in clash else c for c in left.columns]
    new_right = [f"{c}{ry}" if c in clash else c for c in right.columns]
    overlap = (set(new_left) & set(new_right)) - set(on)
    if overlap:
        raise ValueError(f"suffixed names clash: {sorted(overlap)}")
    left, right = left.toDF(*new_left), right.toDF(*new_right)
    if not null_safe:
        return left.join(right, on, how)
    right = right.withColumnsRenamed({c: f"_right_{c}" for c in on})
    same = reduce(and_, [left[c].eqNullSafe(right[f"_right_{c}"]) for c in on])
    keys = [F.coalesce(c, f"_right_{c}").alias(c) for c in on]
    return left.join(right, same, how).select(*keys, *[c for c in new_left + new_right if c not in on])


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value of ``column``: (value, count)."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
