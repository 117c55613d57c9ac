"""Header CSV files that read back without loss.

Writing keeps leading and trailing white space (Spark trims it by default
when writing), doubles quotes inside quoted values, writes null as an empty
unquoted field and empty text as ``""``. Reading uses multi-line records and
maps only an unquoted empty field to null, so empty text and null stay
distinct; NaN is written and read as ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A null marker that never matches a value read back: unquoted empty fields
# already come back as null, and quoted empty fields must stay empty text.
_NEVER = "\u0000"

# Texts that data frame libraries read from CSV as missing values, besides empty text.
MISSING_TEXTS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
                 "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": _NEVER,
    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files, replacing earlier output at ``path``.

    Struct, array and map columns are written as JSON text.
    """
    nested = (T.StructType, T.ArrayType, T.MapType)
    cols = [F.to_json(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, nested) else F.col(f"`{f.name}`")
            for f in df.schema.fields]
    df.select(*cols).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files written by :func:`write_csv` with a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def missing_as_null(df: DataFrame) -> DataFrame:
    """Text columns with empty text and the exact spellings of :data:`MISSING_TEXTS` as null."""
    texts = {f.name: F.when(~F.col(f"`{f.name}`").isin("", *MISSING_TEXTS), F.col(f"`{f.name}`"))
             for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(texts)
