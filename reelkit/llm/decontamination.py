"""Find passages of benchmark items in documents, also where single words were replaced.

Seeds are hashes of five words within a span of eight; four fixed masks say which
positions count and which may differ. Seeds that a document and an item share are
joined, and the words around each hit are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.bit_maps import bit_map, in_bit_map
from reelkit.llm.storage import stored
from reelkit.llm.word_hashing import hashed_texts, window_hashes
from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

# These find every 20-word window with up to 4 replaced words, and every 10-word item with up to 2.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 5, 6), (0, 1, 4, 6, 7), (0, 3, 5, 6, 7))
SPAN = 8
WINDOW_WORDS = 20
EQUAL_PERCENT = 80
AROUND = WINDOW_WORDS  # words that are compared on each side of a seed
CONTEXT = 2 * AROUND + SPAN
SEED_SCHEMA = "id long, text_hash long, seed long, words binary, n_words long"


def _seeds(bits, padding: int):
    """One row for each seed of each text (of those in ``bits``, if given), with the words around it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = np.arange(CONTEXT) - AROUND
        for batch in batches:
            for first, words, bounds in hashed_texts(batch.column("text")):
                found = []
                for rank, mask in enumerate(MASKS):
                    seeds = window_hashes(words, mask) + np.uint64(rank)
                    at = np.arange(len(seeds)) if bits is None else np.flatnonzero(in_bit_map(bits.value, seeds))
                    text = np.searchsorted(bounds, at, side="right") - 1
                    whole = at + max(mask) < bounds[text + 1]
                    found.append((seeds[at[whole]], at[whole], text[whole]))
                seeds, at, text = (np.concatenate(parts) for parts in zip(*found))
                for part in range(0, len(at), 50_000):
                    s, a, t = (x[part:part + 50_000] for x in (seeds, at, text))
                    near = a[:, None] + reach
                    inside = (near >= bounds[t][:, None]) & (near < bounds[t + 1][:, None])
                    context = np.where(inside, words[np.clip(near, 0, len(words) - 1)], np.uint64(padding))
                    # A text that repeats itself has the same words around many seeds.
                    _, once = np.unique(np.column_stack([t.astype(np.uint64), s, context.sum(axis=1, dtype=np.uint64)]),
                                        axis=0, return_index=True)
                    rows = pa.array(first + t[once])
                    yield pa.RecordBatch.from_arrays([
                        batch.column("id").take(rows), batch.column("text_hash").take(rows),
                        pa.array(s[once].view(np.int64)), pa.array([c.tobytes() for c in context[once]], pa.binary()),
                        pa.array((bounds[t[once] + 1] - bounds[t[once]]).astype(np.int64)),
                    ], ["id", "text_hash", "seed", "words", "n_words"])
    return read


def best_window(words: np.ndarray, item: np.ndarray, item_padding: int, n_item: np.ndarray) -> np.ndarray:
    """For each row the most equal words in a window of WINDOW_WORDS (or the whole item, if shorter) of the item."""
    equal = np.pad(np.cumsum(words == item, axis=1), ((0, 0), (1, 0)))
    inside = np.pad(np.cumsum(item != np.uint64(item_padding), axis=1), ((0, 0), (1, 0)))
    best = np.zeros(len(words), np.int64)
    width = np.minimum(n_item, WINDOW_WORDS)
    for size in np.unique(width):
        rows = np.flatnonzero(width == size)
        within = inside[rows, size:] - inside[rows, :-size] == size
        best[rows] = np.where(within, equal[rows, size:] - equal[rows, :-size], 0).max(axis=1)
    return best


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        words, item = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, CONTEXT)
                       for c in ("words", "item_words"))
        n_item = batch.column("n_item").to_numpy()
        equal = best_window(words, item, 1, n_item)
        width = np.minimum(n_item, WINDOW_WORDS)
        leak = pa.array(100 * equal >= EQUAL_PERCENT * width)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_hash"), batch.column("item_id"), pa.array(equal), pa.array(width)],
            ["id", "text_hash", "item_id", "equal_words", "window_words"]).filter(leak)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage.

    A passage is a window of 20 words of the item, or the whole item if that is shorter, of which
    80 percent stand in the document at the same distances. Items of fewer than five words are too
    short to tell from chance and match nothing, like null and empty texts. Returns ``id, text_hash,
    item_id, equal_words, window_words`` once for each pair; repeated rows count once, and rows that
    share an id but not a text are told apart by text_hash. Other columns aren't read.
    """
    def texts(df: DataFrame, key: str, text: str) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"),
                         F.xxhash64(F.col(text)).alias("text_hash"))

    items = stored(texts(benchmark, item_column, item_text_column).mapInArrow(_seeds(None, 1), SEED_SCHEMA), "item_seeds")
    bits = docs.sparkSession.sparkContext.broadcast(bit_map(items.select("seed")))
    hits = texts(docs, id_column, text_column).mapInArrow(_seeds(bits, 0), SEED_SCHEMA)
    pairs = hits.drop("n_words").join(items.select(
        "seed", F.col("id").alias("item_id"), F.col("words").alias("item_words"), F.col("n_words").alias("n_item")), "seed")
    found = pairs.mapInArrow(_compare, "id long, text_hash long, item_id long, equal_words long, window_words long")
    leaks = stored(found.groupBy("id", "text_hash", "item_id").agg(
        F.max("equal_words").alias("equal_words"), F.first("window_words").alias("window_words")), "leaks")
    bits.unpersist()
    return leaks
