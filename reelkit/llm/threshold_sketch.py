"""Fingerprints of texts: all shingle hashes below a fixed share of the hash range.

The same hashes are kept wherever a shingle occurs, so fingerprints can be merged, and they tell how much of a
short document stands in a long one. A text of few shingles would keep too few hashes, so at least LEAST_HASHES
of its smallest are kept. A fingerprint states up to which limit it is complete; two are compared up to the
lower limit. Shingles are runs of SHINGLE_BYTES bytes of a text in UTF-8; a shorter text is one shingle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelkit.llm.word_hashing import mix
from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

SHINGLE_BYTES = 8
KEPT_SHARE = 1 / 128
LEAST_HASHES = 64
PIECE_BYTES = 1 << 18  # of a text that is hashed at once
ALL = np.iinfo(np.uint64).max
_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for every run of SHINGLE_BYTES bytes, by doubling shorter runs."""
    hashes, length = mix(data.astype(np.uint64) + np.uint64(1)), 1
    while length < SHINGLE_BYTES:
        hashes = hashes[:-length] * (_BASE + np.uint64(2 * length)) + hashes[length:]
        length *= 2
    return mix(hashes)


def sketch(text: bytes, share: float = KEPT_SHARE, least: int = LEAST_HASHES) -> np.ndarray:
    """The limit up to which the sketch is complete, then the kept hashes in ascending order; ``[ALL]`` if there are none."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.array([ALL], np.uint64)
    if len(data) < SHINGLE_BYTES:
        data = np.r_[data, np.full(SHINGLE_BYTES - len(data), 255, np.uint8)]  # a byte that no text in UTF-8 has
    below, kept, dropped = np.uint64(share * 2.0 ** 64), np.zeros(0, np.uint64), False
    for first in range(0, len(data) - SHINGLE_BYTES + 1, PIECE_BYTES):
        hashes = shingle_hashes(data[first:first + PIECE_BYTES + SHINGLE_BYTES - 1])
        # Nearly always enough of them lie below this value, so that the others needn't be sorted.
        likely = np.uint64(max(int(below), min(int(ALL), 2 * least * int(ALL) // len(hashes))))
        some = np.unique(np.r_[kept, hashes[hashes <= likely]])
        if np.searchsorted(some, likely, side="right") < least:
            some = np.unique(np.r_[kept, hashes])
        kept = some[:max(int(np.searchsorted(some, below)), least)]
        dropped |= bool(max(some[-1], hashes.max()) > kept[-1])
    limit = max(kept[-1], below) if dropped else ALL
    return np.r_[limit, kept]


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of two texts together, complete up to the lower limit."""
    limit = min(one[0], other[0])
    hashes = np.union1d(one[1:], other[1:])
    return np.r_[limit, hashes[hashes <= limit]]


def to_text(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def containment(one: np.ndarray, other: np.ndarray) -> tuple[float, float]:
    """Estimated shares of the first text's shingles that are in the second, and of the second's in the first."""
    limit = min(one[0], other[0])
    a, b = (s[1:np.searchsorted(s[1:], limit, side="right") + 1] for s in (one, other))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return tuple(shared / len(s) if len(s) else float(len(a) == len(b)) for s in (a, b))


def _add_fingerprint(text_column: str):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column).cast(pa.binary())
            prints = [to_text(sketch(text.as_py() or b"")) for text in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.string())], [*batch.schema.names, "_new"])
    return add


def with_fingerprint(docs: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """All rows of ``docs`` with the fingerprint of a text column; a column of that name is replaced.

    A null text counts as empty. Equal texts have equal fingerprints.
    """
    others = docs.drop(name) if name != text_column else docs
    added = others.mapInArrow(_add_fingerprint(text_column), StructType([*others.schema.fields, StructField("_new", StringType())]))
    return added.drop(name).withColumnRenamed("_new", name)


def likeness(one: str | Column, other: str | Column) -> Column:
    """How much of the text with fewer shingles is in the other, from 0 to 1, by two fingerprint columns; null if one is null."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([max(containment(from_text(x), from_text(y))) if x and y else None for x, y in zip(a, b)], dtype=float)
    return compare(one, other)
