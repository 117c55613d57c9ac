"""Prepare a document table for training, in stages that are each written and read again.

The stages drop toxic documents, keep one of each group of near copies, drop documents that
hold benchmark passages, blank out credentials, and pack what is left into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.decontamination import benchmark_leaks
from reelkit.llm.length_packing import pack_by_length
from reelkit.llm.secret_scan import find_secrets
from reelkit.llm.shingle_join import near_copy_components
from reelkit.llm.storage import stored
from reelkit.llm.toxicity import fit_toxicity_grammar, score_toxicity
from reelkit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below one half; null and empty texts and repeated rows are judged like any other."""
    grammar = fit_toxicity_grammar(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, grammar).where("toxicity < 0.5").drop("toxicity")


def _same_row(docs: DataFrame, found: DataFrame):
    """Whether a found ``id`` and ``text_hash`` are those of a document; a null id equals a null id."""
    return docs["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near copies, that with the smallest id; repeated rows count as copies.

    Components are told apart by their texts, so documents without an id or with the same one stay if their texts
    differ. Documents without words are no copies of each other, but of their repeated rows one stays.
    """
    found = near_copy_components(docs)
    alone = F.when(F.col("n_shingles") == 0, F.struct("id", "text_hash"))
    texts = found.groupBy("component", alone.alias("alone"), "id", "text_hash").agg(F.count("*").alias("times"))
    kept = stored(texts.groupBy("component", "alone").agg(F.min(F.struct("id", "text_hash", "times")).alias("kept"))
                  .select("kept.*"), "corpus/kept")
    once, repeated = kept.where("times = 1"), kept.where("times > 1")
    one = docs.join(once, _same_row(docs, once), "left_semi")
    if repeated.isEmpty():
        return one
    return one.union(docs.join(repeated, _same_row(docs, repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; null and empty texts hold none, repeated rows stay."""
    leaks = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("id", "text_hash").distinct()
    return docs.join(leaks, _same_row(docs, leaks), "left_anti")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and n_chars counted anew where that changed a text."""
    found = find_secrets(docs, redacted=True)
    changed = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", changed).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The batch of every sequence; null texts count as empty, and repeated rows are packed each."""
    return pack_by_length(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
