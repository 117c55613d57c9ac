"""Scalar cleaning expressions for counters held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coerce_numeric(col: Column, fill: float | None = None) -> Column:
    """Text or number to double: unparsable, NaN and infinite values become null (or ``fill``).

    ``try_cast`` keeps working under ANSI mode; it would read ``"NaN"`` as NaN
    and ``"1d"`` as 1, so both are turned into missing values explicitly.
    """
    text = col.cast("string")
    numeric_text = F.trim(text).rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
    value = F.when(numeric_text, F.trim(text).try_cast("double"))
    clean = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
    return clean if fill is None else F.coalesce(clean, F.lit(float(fill)))
