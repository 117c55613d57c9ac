"""Sets of hashes as bit maps of a fixed size, small enough to send to every task.

A bit map may hold more than was put in, never less: use it to skip most of what a
join would drop anyway, and let the join decide.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

BITS = 1 << 26  # 8 MB, whatever the number of hashes


def bit_map(hashes: DataFrame) -> np.ndarray:
    """The bit map of the only column of ``hashes`` (BIGINT), built with SQL's bitmap functions."""
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(BITS)) + 1
    parts = (hashes.select(bit.alias("bit")).groupBy(F.expr("bitmap_bucket_number(bit)").alias("part"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")).collect())
    bits = np.zeros(BITS // 8, np.uint8)
    for part in parts:
        start = (part["part"] - 1) * 4096
        bits[start:start + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)
    return bits


def in_bit_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may have been put in."""
    bit = hashes.view(np.uint64) & np.uint64(BITS - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
