"""Profiling and data-quality operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.session import ensure_checkpoint_dir


def column_profile(df: DataFrame) -> DataFrame:
    """Per top-level column: its Spark SQL type, non-null count and the row count.

    One aggregation pass computes every count; the result is unpivoted into
    one row per column.
    """
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(names)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"_n{i}").alias("non_null")) for i, c in enumerate(names)]))
    return counts.select(stacked.alias("c"), F.col("_rows").alias("rows")).select(
        "c.column_name", "c.data_type", "c.non_null", "rows")


QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def quartiles(values: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation) per ``column_name`` of the non-null values ``v``.

    Equal values are counted, and the counts sorted into ranges of values that
    each task ranks by itself; only the sums of the ranges are added up in one
    place. The ranges are checkpointed, as a second sampling could cut them
    elsewhere.
    """
    ensure_checkpoint_dir(values.sparkSession)
    counted = (values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
               .repartitionByRange("column_name", "v").withColumn("part", F.spark_partition_id()).checkpoint())
    column = Window.partitionBy("column_name")
    earlier = column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy("column_name", "part").agg(F.sum("n").alias("size")).select(
        "column_name", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(column).alias("total"))
    within = Window.partitionBy("column_name", "part").orderBy("v")
    # One row per column and task: a bounded broadcast.
    placed = (counted.join(F.broadcast(ranges), ["column_name", "part"])
              .withColumn("end", F.col("before") + F.sum("n").over(within)))

    def value_at(position: Column) -> Column:
        return F.max(F.when((position >= F.col("end") - F.col("n")) & (position < F.col("end")), F.col("v")))

    found = placed.groupBy("column_name").agg(F.max("total").alias("total"), *[
        F.struct(value_at(F.floor(p * (F.col("total") - 1))).alias("low"),
                 value_at(F.ceil(p * (F.col("total") - 1))).alias("high")).alias(name) for name, p in QUARTILES.items()])

    def between(name: str, p: float) -> Column:
        low, high, position = F.col(f"{name}.low"), F.col(f"{name}.high"), p * (F.col("total") - 1)
        part = position - F.floor(position)
        return F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name)

    return found.select("column_name", *[between(name, p) for name, p in QUARTILES.items()])


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample stddev, min, quartiles (linear interpolation), max per column.

    Null and NaN are ignored. The columns are unpivoted into (name, value)
    rows, so that one grouped aggregation serves every column, and one
    ranking of their values gives the quartiles.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns]))
        .alias("kv")).select("kv.column_name", "kv.v")
    valid = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = valid.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"), F.max("v").alias("max"))
    names = F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    every = df.sparkSession.range(1).select(names)
    return (every.join(stats, "column_name", "left").join(quartiles(valid), "column_name", "left")
            .select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "mean",
                    F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"), "min",
                    *QUARTILES, "max"))


def key_profile(df: DataFrame, table: str, column: str) -> DataFrame:
    """rows, distinct non-null values and whether no non-null value repeats."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(column)).alias("_nn"),
                  F.countDistinct(F.col(column)).alias("distinct_values")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows", "distinct_values",
        (F.col("_nn") == F.col("distinct_values")).alias("is_unique"))


def blank(col: Column) -> Column:
    """True when the text is empty or holds only white space."""
    return col.rlike(r"^\s*$")


def reasons_array(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in the given order."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def post_record_checks() -> list[tuple[str, Column]]:
    counters = ["comment_count", "upvote_count", "view_count", "exit_count", "rating_count", "share_count"]
    rating = F.col("average_rating")
    return [
        ("negative_counter", F.coalesce(F.greatest(*[F.col(c) < 0 for c in counters]), F.lit(False))),
        ("missing_counter", F.greatest(*[F.col(c).isNull() for c in
                                          ("comment_count", "upvote_count", "view_count", "share_count")])),
        ("bad_rating", F.coalesce(F.isnan(rating) | (rating < 0) | (rating > 100), F.lit(False))),
        ("no_category", F.col("category").isNull() | F.col("category.name").isNull()),
        ("blank_title", F.col("title").isNull() | blank(F.col("title"))),
        ("no_author", F.col("username").isNull()),
    ]


def user_record_checks() -> list[tuple[str, Column]]:
    email = F.col("email")
    lat, lon = F.col("latitude"), F.col("longitude")
    lat_ok = lat.isNull() | (lat.rlike(DECIMAL_TEXT) & lat.try_cast("double").between(-90, 90))
    lon_ok = lon.isNull() | (lon.rlike(DECIMAL_TEXT) & lon.try_cast("double").between(-180, 180))
    one_missing = lat.isNull() != lon.isNull()
    return [
        ("bad_email", email.isNull() | ~email.rlike(r"^[^@]+@[^@]+$")),
        ("bad_location", one_missing | ~F.coalesce(lat_ok, F.lit(False)) | ~F.coalesce(lon_ok, F.lit(False))),
        ("negative_counter", F.coalesce(F.greatest(*[F.col(c) < 0 for c in
                                                      ("follower_count", "following_count", "share_count")]),
                                        F.lit(False))),
        ("blank_bio", F.col("bio").isNotNull() & blank(F.col("bio"))),
    ]


def split_by_checks(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with a ``reasons`` array)."""
    tagged = df.withColumn("reasons", reasons_array(checks))
    failing = tagged.where(F.size("reasons") > 0)
    passing = tagged.where(F.size("reasons") == 0).drop("reasons")
    return passing, failing
