"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import stored


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Give every vertex the smallest vertex of its component.

    ``links`` has columns ``a`` and ``b``. Returns ``vertex, component`` for every
    vertex that has a link to another one. Each pass first ties the larger
    neighbours of a vertex to its smallest neighbour, then the smaller ones, until
    every link leads straight to a smallest vertex; the number of passes grows with
    the logarithm of the longest path. Minima are combined before the shuffle, so
    that a vertex with very many links doesn't gather them in one task.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        large = large.where("a <> b").distinct()
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        after = stored(small.union(root.select("a", F.col("root").alias("b"))).distinct(), "links")
        changed = _digest(after) != _digest(edges)
        edges = after
        if not changed:
            break
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
