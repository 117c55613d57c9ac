"""What was known before each row: earlier rows of a key counted, and the latest state of a key looked up.

One post or user may hold a large share of all rows, so no step orders all rows of a key in one task. Time is cut
into slices. Rows are ordered only within a slice of their key; what the slices before it add is one value per key
and slice, computed from totals and joined back. Versions need this only for the few keys that hold much of a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_MINUTES = 7 * 24 * 60  # most keys have few rows an hour, so that shorter slices leave nearly as many totals as rows


def _slice(at: str, minutes: int) -> Column:
    return F.expr(f"unix_micros({at}) div {minutes * 60_000_000}")


def _earlier_slices(*keys: str):
    return Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)


def count_earlier(rows: DataFrame, keys: list[str], at: str, name: str, minutes: int = SLICE_MINUTES) -> DataFrame:
    """Rows with ``name``: how many rows of the same keys have a smaller ``at``; 0 where a key is null.

    Rows without ``at`` are left out. The left join lets Spark skip this count wherever a later step of the plan
    reads the rows but not ``name``.
    """
    sliced = rows.withColumn("_slice", _slice(at, minutes))
    before = sliced.groupBy(*keys, "_slice").agg(F.count("*").alias("_rows")).select(
        *keys, "_slice", F.coalesce(F.sum("_rows").over(_earlier_slices(*keys)), F.lit(0)).alias("_before"))
    within = F.rank().over(Window.partitionBy(*keys, "_slice").orderBy(at)) - 1
    return (sliced.withColumn("_within", within).where(F.col("_slice").isNotNull()).join(before, [*keys, "_slice"], "left")
            .withColumn(name, F.coalesce(F.col("_before") + F.col("_within"), F.lit(0)).cast("long")).select(*rows.columns, name))


def latest_state(rows: DataFrame, states: DataFrame, key: str, at: str, name: str, minutes: int = SLICE_MINUTES) -> DataFrame:
    """Rows with ``name``: the ``state`` of their key that is latest but not after ``at``, null without one.

    ``states`` has the columns ``key``, ``at`` and ``state``, with one non-null state per key and moment. Rows without
    a key or ``at`` are left out.
    """
    known = states.select(key, at, "state").withColumn("_slice", _slice(at, minutes))
    asked = rows.select(key, at, F.struct(*rows.columns).alias("_row")).withColumn("_slice", _slice(at, minutes))
    # Filtered here, so that both uses of the line read the states from the same shuffle.
    line = known.unionByName(asked, allowMissingColumns=True).where(F.col(key).isNotNull() & F.col("_slice").isNotNull())
    before = line.groupBy(key, "_slice").agg(F.max_by("state", F.when(F.col("state").isNotNull(), F.col(at))).alias("_last")).select(
        key, "_slice", F.last("_last", ignorenulls=True).over(_earlier_slices(key)).alias("_before"))
    # A state comes before the rows of its own moment.
    within = F.last("state", ignorenulls=True).over(
        Window.partitionBy(key, "_slice").orderBy(at, F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0))
    return (line.withColumn("_within", within).where(F.col("_row").isNotNull()).join(before, [key, "_slice"], "left")
            .select("_row.*", F.coalesce("_within", "_before").alias(name)))


def happens_within(rows: DataFrame, happened: DataFrame, keys: list[str], at: str, days: int, name: str) -> DataFrame:
    """Rows with ``name``: whether ``happened`` has a row of the same keys from ``at`` to ``days`` later, ends included.

    Time is cut into spans of that length: what answers a row lies in its own span or in the next one.
    """
    span = days * 86_400_000_000
    micros = F.unix_micros(at)
    own = F.expr(f"unix_micros({at}) div {span}")
    events = happened.select(*keys, micros.alias("_at"), F.explode(F.array(own, own - 1)).alias("_span")).distinct()
    asked = rows.select(*keys, micros.alias("_at"), own.alias("_span"), F.struct(*rows.columns).alias("_row"))
    ahead = Window.partitionBy(*keys, "_span").orderBy("_at").rangeBetween(0, span)
    return (asked.unionByName(events, allowMissingColumns=True)
            .withColumn(name, F.max(F.col("_row").isNull()).over(ahead))
            .where(F.col("_row").isNotNull()).select("_row.*", name))


def crowded_keys(rows: DataFrame, key: str) -> list:
    """The keys that hold more than a thousandth of all rows each: fewer than a thousand, however large the table is."""
    share = rows.count() / 1000
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    return [row[0] for row in counts.where(F.col("_rows") > share).collect()]


def versions(states: DataFrame, key: str, at: str, minutes: int = SLICE_MINUTES) -> DataFrame:
    """Unbroken runs of the same ``state`` per key: version, valid_from, valid_to (null for the last) and the state.

    ``states`` has one row per key and moment; rows that lack one are left out. A null in a state equals a null, and
    NaN equals NaN. All rows of a key are ordered together, except for crowded keys, whose rows are cut into slices.
    """
    crowded = F.col(key).isin(crowded_keys(states, key))
    states = states.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    in_time = Window.partitionBy(key).orderBy(at)
    starts = (states.where(~crowded).withColumn("_previous", F.lag("state").over(in_time))
              .where(~F.col("state").eqNullSafe(F.col("_previous"))))
    whole = starts.select(key, F.row_number().over(in_time).alias("version"), F.col(at).alias("valid_from"),
                          F.lead(at).over(in_time).alias("valid_to"), "state")
    return whole.unionByName(_sliced_versions(states.where(crowded), key, at, minutes))


def _sliced_versions(states: DataFrame, key: str, at: str, minutes: int) -> DataFrame:
    """:func:`versions` for keys of any number of rows: no task orders more than a slice of a key."""
    sliced = states.withColumn("_slice", _slice(at, minutes))
    before = sliced.groupBy(key, "_slice").agg(F.max_by("state", at).alias("_last")).select(
        key, "_slice", F.last("_last").over(_earlier_slices(key)).alias("_before"))
    previous = F.coalesce(F.lag("state").over(Window.partitionBy(key, "_slice").orderBy(at)), F.col("_before"))
    starts = (sliced.join(before, [key, "_slice"]).withColumn("_previous", previous)
              .where(~F.col("state").eqNullSafe(F.col("_previous"))).select(key, at, "state"))
    numbered = count_earlier(starts, [key], at, "_earlier", minutes).select(
        key, (F.col("_earlier") + 1).cast("int").alias("version"), F.col(at).alias("valid_from"), "state")
    following = numbered.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return numbered.join(following, [key, "version"], "left").select(key, "version", "valid_from", "valid_to", "state")
