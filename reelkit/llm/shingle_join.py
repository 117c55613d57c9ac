"""Find documents with nearly the same word shingles through trees of count vectors.

The distinct five-word shingles of a text are hashed into groups; the counts by
group are a point, and the sum of the coordinate-wise minima of two points bounds
the overlap of their sets. A tree of bounding boxes over the points skips whole
leaves by that bound, and pairs that survive it are verified on the sets.

A single tree over a corpus would prune little, as counts of unrelated texts of one
length are alike, so points are first dealt to many small trees: one for each key
made of a few smallest hashes that nearly equal sets share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.bit_maps import bit_map, in_bit_map
from reelkit.llm.components import connected_components
from reelkit.llm.storage import stored
from reelkit.llm.word_hashing import hashed_texts, mix, shingle_sets
from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
KEYS, MINIMA = 25, 5  # a pair at 80 percent shares a key with probability 1 - (1 - 0.8**5)**25 = 0.99995
GROUPS = 256
LEAF_POINTS = 32
TREE_POINTS, TREE_SHINGLES = 600, 1_000_000  # half of what one task holds


def set_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys that a set shares with nearly every set of at least 80 percent similarity."""
    factors = mix(np.arange(1, KEYS * MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
    smallest = np.full(KEYS * MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 2048):
        np.minimum(smallest, (factors[:, None] * shingles[None, first:first + 2048]).min(axis=1), out=smallest)
    rows = mix(smallest).reshape(KEYS, MINIMA)
    return mix((rows * factors[:MINIMA]).sum(axis=1, dtype=np.uint64) + factors[:KEYS])


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, words, bounds in hashed_texts(column):
        yield from shingle_sets(words, bounds, size)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys, lengths = [], [], [], [0]
            for shingles in _sets(batch.column("text"), size):
                counts.append(len(shingles))
                digests.append(int(mix(shingles).sum(dtype=np.uint64)))
                keys.append(set_keys(shingles) if len(shingles) else shingles)
                lengths.append(lengths[-1] + len(keys[-1]))
            flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("text_hash"), pa.array(counts, pa.int64()),
                pa.array(np.array(digests, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat)),
            ], ["id", "text_hash", "n_shingles", "set_id", "keys"])
    return sketch


def _marked_sets(size: int, marks):
    """Sets of the texts whose row is marked in the bit map, under the same set_id as before."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_bit_map(marks.value, batch.column("mark").to_numpy())))
            ids, sets = [], []
            for shingles in _sets(batch.column("text"), size):
                ids.append(int(mix(shingles).sum(dtype=np.uint64)))
                sets.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(sets, pa.binary())], ["set_id", "shingles"])
    return read


def similar_links(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> list[tuple[int, int]]:
    """Links that join every two sets of at least ``percent`` similarity, directly or by way of others.

    Sets that are already joined aren't compared again, so at most one link for each set is returned.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(sizes, kind="stable")
    points = np.stack([np.bincount((sets[i] >> np.uint64(20) & np.uint64(GROUPS - 1)).astype(np.int64),
                                   minlength=GROUPS) for i in order]).astype(np.int32)
    sizes = sizes[order]
    leaves = np.arange(0, len(order), LEAF_POINTS)
    boxes = np.maximum.reduceat(points, leaves)
    component = np.arange(len(order))
    links = []
    for at in range(len(order) - 1):
        first_leaf = at // LEAF_POINTS
        bounds = np.minimum(boxes[first_leaf:], points[at]).sum(axis=1)
        open_leaves = leaves[first_leaf:][(100 + percent) * bounds >= percent * (sizes[at] + sizes[leaves[first_leaf:]])]
        near = (open_leaves[:, None] + np.arange(LEAF_POINTS)).ravel()
        near = near[(near > at) & (near < len(order))]
        near = near[component[near] != component[at]]
        bounds = np.minimum(points[near], points[at]).sum(axis=1)
        passed = (100 + percent) * bounds >= percent * (sizes[at] + sizes[near])
        near = near[passed][np.argsort(-bounds[passed], kind="stable")]
        own = sets[order[at]]
        while len(near):
            some, near = near[:LEAF_POINTS], near[LEAF_POINTS:]
            theirs = np.concatenate([sets[order[i]] for i in some])
            found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            shared = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            for other in some[(100 + percent) * shared >= percent * (sizes[at] + sizes[some])]:
                if component[other] != component[at]:
                    links.append((int(order[at]), int(order[other])))
                    component[component == component[other]] = component[at]
            near = near[component[near] != component[at]]
    return links


def _tree_links(percent: int):
    def search(group: pa.Table) -> pa.Table:
        ids = group.column("set_id").to_numpy()
        links = similar_links([np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()], percent)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return search


def near_copy_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Join documents whose shingle sets have a Jaccard similarity of ``percent`` or more into components.

    Returns ``id, text_hash, n_shingles, component_id, component`` for each row of ``docs``; component_id is
    the smallest id that can be reached by links. ``component`` tells components apart whatever their ids, and
    is null for texts without words. Equal sets, such as those of exact or repeated
    copies, count as one point. Texts that are null or have no words link with nothing. Rows with a
    null id take part, but a component has a null id only if all its ids are null. Other columns
    of ``docs`` aren't read.

    Trees of more than TREE_POINTS sets are split into blocks, and every two blocks meet in a task.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"),
                       F.xxhash64(F.col(text_column)).alias("text_hash"))
    mark = F.xxhash64("id", "text_hash")  # of one text for each set, to read again
    sketches = stored(rows.mapInArrow(
        _sketches(shingle_words), "id long, text_hash long, n_shingles long, set_id long, keys array<long>"), "sketches")

    points = sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("id").alias("smallest_id"), F.min(mark).alias("mark"), F.first("n_shingles").alias("n_shingles"),
        F.first("keys").alias("keys"))
    points = stored(points, "points")
    keyed = points.select("set_id", "n_shingles", F.explode("keys").alias("key"))
    trees = keyed.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"),
                                     F.sum(F.xxhash64("set_id") / 4096).cast("long").alias("members")).where("n > 1")
    # Keys with the same members need one tree.
    trees = trees.groupBy("n", "total", "members").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.greatest(F.col("n") / TREE_POINTS, F.col("total") / TREE_SHINGLES)).cast("int")
    placed = stored(keyed.select("key", "set_id").join(trees.select("key", blocks.alias("blocks")), "key"), "placed")

    marks = placed.select("set_id").distinct().join(points.select("set_id", "mark"), "set_id").select("mark")
    bits = spark.sparkContext.broadcast(bit_map(marks))
    sets = (rows.select("text", mark.alias("mark")).mapInArrow(
        _marked_sets(shingle_words, bits), "set_id long, shingles binary")
        .groupBy("set_id").agg(F.first("shingles").alias("shingles")))

    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    meetings = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other)))
    links = (placed.select("key", "set_id", F.explode(meetings).alias("meeting")).join(sets, "set_id")
             .groupBy("key", "meeting").applyInArrow(_tree_links(percent), "a long, b long"))

    found = connected_components(links)
    bits.unpersist()
    named = found.join(points.select(F.col("set_id").alias("vertex"), "smallest_id"), "vertex")
    smallest = named.groupBy("component").agg(F.min("smallest_id").alias("joined_id"))
    joined = named.join(smallest, "component").select(F.col("vertex").alias("set_id"), "joined_id", "component")
    classes = points.join(joined, "set_id", "left").select(
        "set_id", F.when(F.col("component").isNull(), F.col("smallest_id")).otherwise(F.col("joined_id")).alias("class_id"),
        F.coalesce("component", "set_id").alias("component"))
    return (sketches.join(classes, "set_id", "left")
            .select("id", "text_hash", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("id")).alias("component_id"),
                    "component"))
