"""Generic relational helpers and scalar cleaning on small hand-made rows."""

import pytest

from reelkit.functions.scalars import coerce_numeric
from reelkit.operators.relational import drop_columns, flatten_structs, join_with_suffixes, value_counts


def test_flatten_structs(spark):
    df = spark.createDataFrame([(1, (2, ("x", 3)), [1, 2])],
                               "id long, category struct<id:long,inner:struct<name:string,n:long>>, tags array<long>")
    flat = flatten_structs(df)
    assert flat.columns == ["id", "category_id", "category_inner_name", "category_inner_n", "tags"]
    assert tuple(flat.first()) == (1, 2, "x", 3, [1, 2])


def test_drop_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    assert drop_columns(df, ["b", "zz"]).columns == ["a"]
    with pytest.raises(ValueError):
        drop_columns(df, ["zz"], strict=True)


def test_join_with_suffixes(spark):
    left = spark.createDataFrame([(1, 10, "l")], "id long, share_count long, t string")
    right = spark.createDataFrame([(1, 4)], "id long, share_count long")
    joined = join_with_suffixes(left, right, ["id"], "full")
    assert sorted(joined.columns) == ["id", "share_count_x", "share_count_y", "t"]
    with pytest.raises(ValueError):
        join_with_suffixes(left.withColumnRenamed("t", "share_count_y"), right, ["id"])


def test_value_counts(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "c string")
    assert sorted(tuple(r) for r in value_counts(df, "c").collect()) == [("a", 2), ("b", 1)]


def test_coerce_numeric(spark):
    values = ["3", "x", "", "NaN", "1d", None, " 2.5 ", "-1e2", "inf"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.n for r in df.select(coerce_numeric(df.v, fill=0).alias("n")).collect()]
    assert got == [3.0, 0.0, 0.0, 0.0, 0.0, 0.0, 2.5, -100.0, 0.0]


def test_csv_writes_nested_columns_as_json(spark, tmp_path):
    from reelkit.sources.csv_files import write_csv
    df = spark.createDataFrame([(1, ("a", 2))], "id long, c struct<name:string,n:long>")
    write_csv(df, str(tmp_path / "out"))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("*.csv"))
    assert '"{""name"":""a"",""n"":2}"' in text
