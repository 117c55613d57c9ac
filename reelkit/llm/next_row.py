"""Put each row beside the one that follows it in a global order, without ordering all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOWEST = -(1 << 63)


def with_next_row(df: DataFrame, order_column: str, columns: list[str], name: str = "next",
                  keys: DataFrame | None = None) -> DataFrame:
    """All rows with a struct ``name`` of the given columns of the next row by ``order_column``, a BIGINT.

    The first row follows the last one. Null counts as the lowest value, and rows of one value are ordered by a hash of
    themselves. Rows are dealt to ranges of the order, one for each shuffle partition, and the first rows of a
    range also go to the range before it. Rows of one value are in one range, so few rows should share a value.
    ``keys`` may give the same order column from where it costs less to read, as it is read twice more.
    """
    keys = df if keys is None else keys
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(order_column).cast("long"), F.lit(LOWEST))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    borders = sorted(set(keys.select(F.percentile_approx(key, shares, 10 * ranges)).first()[0] or []))
    own = sum((key > border).cast("int") for border in borders) if borders else F.lit(0)
    firsts = sorted(keys.groupBy(own.alias("range")).agg(F.min(key).alias("key")).collect())  # a row for each range
    before = {row["key"]: firsts[i - 1]["range"] for i, row in enumerate(firsts)}
    guest = F.create_map(*[F.lit(x) for item in before.items() for x in item])[key] if before else F.lit(None).cast("int")
    places = F.array_compact(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")),
                                     F.when(guest.isNotNull(), F.struct(guest.alias("range"), F.lit(True).alias("guest")))))
    whole = F.struct("*").alias("row")
    dealt = df.select(whole, key.alias("key"), F.explode(places).alias("place"))
    in_order = Window.partitionBy("place.range").orderBy("place.guest", "key", F.xxhash64("row"))
    following = F.lead(F.struct(*[F.col(f"row.{c}").alias(c) for c in columns])).over(in_order)
    return dealt.select("row", "place", following.alias("following")).where("NOT place.guest").select(
        "row.*", F.col("following").alias(name))
