"""WARC bundles as exact round trips, and main text of made-up pages kept apart from training."""

import hashlib
import io

import pytest
import zstandard
from pyspark.sql import functions as F

from reelkit.llm import page_text
from reelkit.llm.sample_pages import MAIN_MARK, sample_pages
from reelkit.llm.warc_bundles import parse_record, read_records, read_seek_table, write_bundles


def test_round_trip_with_revisits(spark, tmp_path):
    big = "é" * 700
    rows = [(1, "http://a/1", big), (2, "http://a/2", big), (2, "http://a/2", big), (3, None, None), (4, "http://a/\n4", "small"),
            (5, "http://a/5", "small"), (None, "http://a/6", big), *[(i, "http://b", f"page {i} " * 300) for i in range(10, 60)]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS id", "2 AS digest")
    index = write_bundles(pages, str(tmp_path / "bundles"), frame_bytes=4096, bundle_bytes=20_000)
    records = read_records(index).collect()
    payload = {row[0]: (row[2] or "").encode() for row in rows}
    assert len(records) == len(rows)
    for r in records:
        assert (r.payload_bytes, r.payload_digest) == (len(payload[r.record_id]), hashlib.sha1(payload[r.record_id]).hexdigest())
        assert r.record_type == "revisit" or r.payload == payload[r.record_id]
    kinds = sorted((r.record_id or 0, r.record_type, r.refers_to) for r in records if payload[r.record_id] == big.encode())
    assert kinds == [(0, "revisit", 2), (1, "revisit", 2), (2, "response", None), (2, "revisit", 2)]
    assert [r.payload for r in read_records(index.where("record_id = 30")).collect()] == [payload[30]]

    file = index.first().file
    data = open(file.removeprefix("file:"), "rb").read()
    frames = read_seek_table(data)
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert len(whole) == sum(size for _, size in frames) and parse_record(whole)[0]["WARC-Type"] in ("response", "revisit")
    assert write_bundles(pages.limit(0), str(tmp_path / "none")).isEmpty()


def test_each_shared_payload_is_kept_once_when_pages_come_from_a_join(spark, tmp_path):
    # Rows of a join may come in another order each time they are computed.
    shared = spark.range(6).select(F.col("id").alias("group"), F.concat(F.lit("page "), F.repeat(F.col("id").cast("string"), 2000)).alias("html"))
    pages = (spark.range(3000).select(F.col("id").alias("page_id"), (F.col("id") % 6).alias("group")).repartition(40)
             .join(shared.hint("merge"), "group").select((F.col("page_id") - F.col("page_id") % 2).alias("page_id"),
                                                         F.concat(F.lit("u"), "page_id").alias("url"), "html"))
    records = read_records(write_bundles(pages, str(tmp_path / "joined"))).collect()
    assert len(records) == 3000 and len({r.url for r in records}) == 3000
    responses = {r.payload_digest: r.record_id for r in records if r.record_type == "response"}
    assert len(responses) == 6 == sum(r.record_type == "response" for r in records)
    assert all(r.refers_to == responses[r.payload_digest] for r in records if r.record_type == "revisit")


@pytest.fixture(scope="module")
def model(spark):
    return page_text.fit_page_model(spark, sample_pages(400))


def test_main_text_of_unseen_pages(model):
    pages = sample_pages(100, seed=77)
    found = page_text.main_texts([page.replace(MAIN_MARK, "") for page in pages], model)
    right = 0
    for page, text in zip(pages, found):
        blocks = ["".join(parts) for _, parts in page_text.PageTree(page).blocks]
        right += text == "\n".join(" ".join(b.replace(MAIN_MARK, "").split()) for b in blocks if MAIN_MARK in b)
    assert right >= 90


def test_blocks_references_and_odd_pages(spark, model):
    html = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav>'
            "<article><h1>A &amp; B</h1><p>one  <b>two<br>three</b> caf&eacute;<p>four &lt;five&gt; and some more words here.</article>"
            "<footer>&copy; x</footer>")
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<div>" * 3000), (5, "<" * 20_000)], "page_id long, html string")
    found = {r.page_id: r.main_text for r in page_text.extract_main_text(pages.selectExpr("*", "'x' AS main_text"), model).collect()}
    assert found[1] == "A & B\none two three café\nfour <five> and some more words here."
    assert found[2] == found[3] == found[4] == "" and len(found) == 5
    assert page_text.extract_main_text(pages.limit(0), model).isEmpty()


def test_pages_without_head_end_and_with_formulas(model):
    article = ("<article><h1>On squares</h1><p>The square <math><semantics><mrow><msup><mi>x</mi><mn>2</mn></msup></mrow>"
               "<annotation>x^2</annotation></semantics></math> grows faster than the number itself.<p>More words follow here.</article>")
    want = "On squares\nThe square x2 grows faster than the number itself.\nMore words follow here."
    head = '<html><head><meta charset="utf-8"><title>T</title><style>p {}</style><noscript><img src=x></noscript>'
    for start in (head, head + "</head><body>", head + "<body>", head + "</head>"):
        assert page_text.main_texts([start + article], model) == [want]
    blocks = page_text.PageTree("<head><title>T</title> Plain text <b>first</b>").blocks
    assert ["".join(parts).strip() for _, parts in blocks] == ["Plain text first"]


def test_kept_elements_have_kept_parents(model):
    for page in sample_pages(40, seed=5):
        tree = page_text.PageTree(page)
        kept = page_text.main_elements(tree, model.chances(page_text.element_features(tree)))
        assert all(kept[tree.parents[i]] for i in range(1, len(kept)) if kept[i])
