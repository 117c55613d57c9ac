"""Jobs without SQL against plain-Python brute force over the odd tables."""

import ast
import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from reelkit.operators.profile import describe_numeric
from reelkit.plans import ingest


def _literal_summary(payload):
    if payload is None or not payload.strip():
        return (False, None, None, None)
    try:
        value = ast.literal_eval(payload.strip())
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return (False, None, None, None)

    def plain(x):
        if isinstance(x, (str, float, type(None), bool)) or type(x) is int:
            return True
        if isinstance(x, list):
            return all(plain(y) for y in x)
        if isinstance(x, dict):
            return all(isinstance(k, str) and plain(v) for k, v in x.items())
        return False

    if not isinstance(value, dict) or not plain(value):
        return (False, None, None, None)
    rid = value.get("id")
    rid = rid if type(rid) is int and -2 ** 63 <= rid < 2 ** 63 else None
    name = value.get("username")
    title = value.get("title")
    return (True, rid, name if isinstance(name, str) else None, title if isinstance(title, str) else None)


def test_decode_legacy_payloads_matches_python(spark, odd):
    got = {r.row_id: (r.decoded, r.id, r.username, r.title) for r in ingest.decode_legacy_payloads(spark, odd).collect()}
    table = pq.read_table(f"{odd}/legacy_rows.parquet", columns=["row_id", "payload"]).to_pylist()
    assert len(got) == len(table)
    for row in table:
        assert got[row["row_id"]] == _literal_summary(row["payload"]), row["row_id"]


def _page_records(row):
    if row["http_status"] != 200:
        return []
    try:
        body = json.loads(row["body"])
    except (ValueError, TypeError):
        return []
    name = "users" if row["feed"] == "users" else "posts"
    if not isinstance(body, dict) or body.get("status") != "success" or not isinstance(body.get(name), list):
        return []
    out = []
    for pos, item in enumerate(body[name]):
        item = item if isinstance(item, dict) else {}
        rid = item.get("id")
        rid = rid if type(rid) is int else None
        user = item.get("username")
        title = item.get("title") if name == "posts" else None
        out.append((row["request_id"], row["feed"], row["page"], pos, rid, user if isinstance(user, str) else None,
                    title if isinstance(title, str) else None))
    return out


def test_ingest_feed_pages_matches_python(spark, odd):
    got = sorted(tuple(r) for r in ingest.ingest_feed_pages(spark, odd).collect())
    rows = pq.read_table(f"{odd}/feed_pages.parquet").to_pylist()
    want = sorted(rec for row in rows for rec in _page_records(row))
    assert got == want


def test_quartiles_equal_those_of_sorted_values(spark):
    rng = np.random.default_rng(5)
    columns = {"spread": rng.normal(size=2001) * 1e6, "tied": rng.integers(0, 4, 2001).astype(float),
               "hot": np.where(rng.random(2001) < 0.8, 7.0, rng.random(2001)), "few": np.array([3.0, 1.0] + [np.nan] * 1999)}
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(7)
    found = {r.column_name: r for r in describe_numeric(df, list(columns)).collect()}
    for name, values in columns.items():
        expected = np.nanpercentile(values, [25, 50, 75])
        assert np.allclose([found[name].q25, found[name].median, found[name].q75], expected, rtol=1e-12, atol=0)
