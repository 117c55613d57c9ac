"""Rows of the old CSV exports, whose record cell holds a Python literal.

The literal grammar (single quotes, ``True``/``False``/``None``) is not JSON,
so a vectorised helper turns each cell into JSON text (or nothing, when the
cell is not one complete literal dict); the JVM then reads fields out of the
JSON with a declared schema. Rows that do not decode are kept aside with
their raw payload instead of failing the whole export.
"""

from __future__ import annotations

import ast
import json
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.functions.scalars import coerce_numeric
from reelkit.operators import keyed_table as kt
from reelkit.sources.feed_api import POST_RECORD_FIELDS, USER_RECORD_FIELDS
from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

_PLAIN = (str, float, type(None), bool)


def _plain_value(value) -> bool:
    """Only strings, numbers, booleans, None, dicts with text keys and lists."""
    if isinstance(value, _PLAIN) or type(value) is int:
        return True
    if isinstance(value, list):
        return all(_plain_value(v) for v in value)
    if isinstance(value, dict):
        return all(isinstance(k, str) and _plain_value(v) for k, v in value.items())
    return False


def literal_to_json(text: str | None) -> str | None:
    """JSON text of a Python-literal dict, or None when the text is not one."""
    if text is None or not text.strip():
        return None
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return None
    if not isinstance(value, dict) or not _plain_value(value):
        return None
    try:
        text = json.dumps(_finite(value), ensure_ascii=False, allow_nan=False)
        text.encode("utf-8")  # half of a surrogate pair is no text
        return text
    except (TypeError, ValueError):
        return None


def _finite(value):
    """The value with infinite or NaN floats (valid literals, not JSON) written as None."""
    if isinstance(value, float):
        return value if math.isfinite(value) else None
    if isinstance(value, list):
        return [_finite(v) for v in value]
    if isinstance(value, dict):
        return {k: _finite(v) for k, v in value.items()}
    return value


@F.pandas_udf(T.StringType())
def literal_json(payload: pd.Series) -> pd.Series:
    """Vectorised :func:`literal_to_json` over a batch of payload cells."""
    return pd.Series([literal_to_json(p) for p in payload], dtype=object)


LEGACY_RECORD_FIELDS = list(dict(POST_RECORD_FIELDS + USER_RECORD_FIELDS).items())


def decode_payloads(rows: DataFrame) -> DataFrame:
    """Rows with ``decoded`` and a VARIANT ``record`` (null when not decoded)."""
    as_json = literal_json(F.col("payload"))
    return (rows.withColumn("_json", as_json)
            .withColumn("record", F.try_parse_json("_json"))
            .withColumn("decoded", F.col("record").isNotNull())
            .drop("_json"))


def _get(record, name: str, dtype: str):
    path = f"$.{name}" if name.replace("_", "").isalnum() else f"$['{name}']"
    return F.try_variant_get(record, path, dtype)


def decoded_summary(decoded: DataFrame) -> DataFrame:
    """row_id, source_file, decoded, id, username, title of every row."""
    rec = F.col("record")
    raw_id = F.try_variant_get(rec, "$.id", "variant")
    record_id = F.when(F.schema_of_variant(raw_id) == "BIGINT", F.try_variant_get(raw_id, "$", "bigint"))
    return decoded.select("row_id", "source_file", "decoded", record_id.alias("id"),
                          _get(rec, "username", "string").alias("username"),
                          _get(rec, "title", "string").alias("title"))


def decoded_records(decoded: DataFrame) -> DataFrame:
    """Decoded rows with every declared record field as a column."""
    rec = F.col("record")
    good = decoded.where(F.col("decoded"))
    fields = []
    for name, dtype in LEGACY_RECORD_FIELDS:
        if name == "id":
            raw = F.try_variant_get(rec, "$.id", "variant")
            fields.append(F.when(F.schema_of_variant(raw) == "BIGINT",
                                 F.try_variant_get(raw, "$", "bigint")).alias("id"))
        else:
            fields.append(_get(rec, name, dtype).alias(name))
    envelope = ["row_id", "source_file", "status", "message", "page", "page_size", "max_page_size"]
    return good.select(*envelope, *fields)


def number_field(record, name: str):
    """A field as double: JSON numbers, and text that spells a decimal number; anything else is null."""
    raw = F.try_variant_get(record, f"$.{name}", "variant")
    kind = F.schema_of_variant(raw)
    return (F.when(kind == "STRING", coerce_numeric(F.try_variant_get(raw, "$", "string")))
            .when(kind != "BOOLEAN", F.try_variant_get(raw, "$", "double")))


def integer_id(record, path: str):
    raw = F.try_variant_get(record, path, "variant")
    return F.when(F.schema_of_variant(raw) == "BIGINT", F.try_variant_get(raw, "$", "bigint"))


def loose_records(decoded: DataFrame) -> DataFrame:
    """Every row with the fields that merging needs, counters as numbers however they were written."""
    rec = F.col("record")
    texts = ["title", "username", "video_link", "first_name", "bio", "role"]
    counters = ["comment_count", "upvote_count", "view_count", "exit_count", "rating_count", "average_rating",
                "share_count", "follower_count", "following_count"]
    category = F.struct(integer_id(rec, "$.category.id").alias("id"), _get_nested(rec, "category.name").alias("name"),
                        number_field(rec, "category.count").alias("count"),
                        _get_nested(rec, "category.description").alias("description"))
    return decoded.select("row_id", "source_file", "decoded", F.when(~F.col("decoded"), F.col("payload")).alias("payload"),
                          integer_id(rec, "$.id").alias("id"), *[_get(rec, c, "string").alias(c) for c in texts],
                          *[number_field(rec, c).alias(c) for c in counters],
                          _get(rec, "upvoted", "boolean").alias("upvoted"), category.alias("category"))


def _get_nested(record, path: str):
    return F.try_variant_get(record, f"$.{path}", "string")


def quarantined(decoded: DataFrame) -> DataFrame:
    """Rows that did not decode, with their raw payload."""
    return decoded.where(~F.col("decoded")).select("row_id", "source_file", "status", "message", "page",
                                                   "page_size", "max_page_size", "payload")


def land_legacy_rows(rows: DataFrame, out_dir: str) -> dict[str, str]:
    """Write decoded records and the quarantine of undecodable rows as the current snapshots below ``out_dir``."""
    paths = {name: kt.new_version(rows.sparkSession, f"{out_dir.rstrip('/')}/{name}") for name in ("records", "quarantine")}
    decoded = decode_payloads(rows).cache()
    try:
        decoded_records(decoded).write.partitionBy("source_file").parquet(paths["records"])
        quarantined(decoded).write.parquet(paths["quarantine"])
    finally:
        decoded.unpersist()
    return paths
