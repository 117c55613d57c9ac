"""Rows that every operator must take: nulls, empty and very long texts, repeated rows, clashing column names."""

TEXTS = [(1, "one two three four five six seven eight nine ten"), (1, "one two three four five six seven eight nine ten"),
         (2, None), (3, ""), (None, "a text without an id"), (4, " \n\t "), (5, "word " * 60_000), (6, "x" * 200_000), (7, "Ünï 😀 çö")]

# Names that operators use for their own columns.
CLASHING = ("id", "text_hash", "label", "secrets", "personal_data", "toxicity", "counts", "seed", "n", "key")


def documents(spark, rows=TEXTS, extra=True):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr("*", *[f"'kept' AS {name}" for name in CLASHING]) if extra else df


def assert_kept(before, after):
    """All columns and rows of ``before`` are in ``after``, but for columns that the operator replaces."""
    assert after.count() == before.count()
    kept = [c for c in before.columns if c not in ("secrets", "personal_data", "toxicity", "text")]
    assert {after.select(c).distinct().count() for c in kept if c in CLASHING} <= {1, after.count()}
    assert set(kept) <= set(after.columns)
