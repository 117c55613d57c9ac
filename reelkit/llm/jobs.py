"""Jobs that apply each operator to the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.decontamination import benchmark_leaks
from reelkit.llm.length_packing import pack_by_length
from reelkit.llm.license_scan import scan_licenses
from reelkit.llm.next_row import with_next_row
from reelkit.llm.page_text import extract_main_text, fit_page_model
from reelkit.llm.personal_data import find_personal_data
from reelkit.llm.phrases import collocations
from reelkit.llm.quality_rules import COUNTS, fit_quality_rules, rejected_by, text_statistics
from reelkit.llm.secret_scan import find_secrets
from reelkit.llm.shingle_join import near_copy_components
from reelkit.llm.threshold_sketch import containment, sketch, to_text
from reelkit.llm.token_alignment import align_tokens, load_tokenizers
from reelkit.llm.toxicity import fit_toxicity_grammar, score_toxicity
from reelkit.llm.warc_bundles import read_records, write_bundles
from reelkit.sources.tables import read_table
from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    found = near_copy_components(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt from four fifths of the labels; the rest is for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    grammar = fit_toxicity_grammar(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), grammar)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    found = benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "equal_words", "window_words")


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the credentials in each document."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != "inferred")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The training batch of every sequence of every document."""
    return pack_by_length(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of each document, with sources as top directories and languages below them."""
    docs = read_table(spark, folder, "documents")
    path = F.concat_ws("/", "source", "lang", F.coalesce(F.col("doc_id").cast("string"), F.lit("unknown")))
    found = scan_licenses(docs.select(path.alias("path"), "text"))
    return found.select(F.substring_index("path", "/", -1).try_cast("long").alias("doc_id"), "*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of each document, and whether it is kept by fixed limits and learnt rules."""
    docs = read_table(spark, folder, "documents")
    rules = fit_quality_rules(docs, read_table(spark, folder, "labels"))
    counted = docs.select("doc_id", F.explode(F.array(text_statistics(F.col("text")))).alias("counts"))
    failed = (F.col("counts.n_words") < 50) | (100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words"))
    rule = rejected_by(rules, F.col("counts"))
    return counted.select("doc_id", *[f"counts.{name}" for name in COUNTS[:5]], failed.alias("base_failed"),
                          (~failed & rule.isNull()).alias("kept"), rule.alias("rejected_by_rule"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to seekable WARC bundles, as read back from there."""
    records = read_records(write_bundles(read_table(spark, folder, "pages")))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    fixed = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, fixed),
                        F.sha2(_joined(F.filter("personal_data", lambda s: s["kind"].isin(*fixed))), 256).alias("base_sha256"),
                        _joined(F.col("personal_data")).alias("spans"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page, without menus, adverts, comments and the like."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, fit_page_model(spark))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed as they can't be in a shuffle, where they make up nearly everything."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts = [pack(text.as_py() or b"") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "packed"])


def _compare_with_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    for batch in batches:
        out = []
        for packed, following in zip(batch.column("packed"), batch.column("next_packed")):
            text, following = (unpack(value.as_py()).decode() for value in (packed, following))
            half = len(text) // 2
            edited = (text[:len(text) - half] + following[:half]).encode()
            own, changed, other = map(sketch, (text.encode(), edited, following.encode()))
            out.append((len(text), hashlib.sha256(edited).hexdigest(), to_text(own), to_text(changed),
                        max(containment(own, changed)), max(containment(own, other))))
        columns = [*zip(*out)] or [()] * len(names)
        types = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], ["doc_id", *names])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document, beside that of a version whose second half comes from the next document.

    The next document is that with the next larger id, or the first after the last. The edited version shows how a
    fingerprint follows a change: its last half of code points is replaced by the first as many of the next one.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.col("text").cast("binary").alias("text"))
    packed = docs.mapInArrow(_packed, "doc_id long, packed binary")
    beside = with_next_row(packed, "doc_id", ["packed"], keys=docs)
    return beside.select("doc_id", "packed", F.col("next.packed").alias("next_packed")).mapInArrow(
        _compare_with_edited, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                              "near_edited double, near_next double")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document; their files are in ``tokenizers`` or TOKENIZER_DIR."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    pair = load_tokenizers(f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
    return align_tokens(read_table(spark, folder, "documents"), pair).withColumnRenamed("id", "doc_id")
