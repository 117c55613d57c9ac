"""Link the tokens of two tokenizers that end at the same bytes of a text, and count the links of a corpus.

A is a byte-level BPE (a ``tokenizers`` JSON file, run by ``tiktoken``), B a ``sentencepiece`` model that puts a space before a text;
both read the same bytes, a space and the text. Offsets at which tokens of both end cut the tokens into
groups, and the last tokens of each group are linked.

Most groups are one token on each side with the same bytes. Their counts are kept in a vector as long as
A's vocabulary, by a map from A's ids to B's made beforehand; only the other groups are counted as pairs.
Linked tokens end with the same bytes, so one is an ending of the other: the number of different pairs is
bounded by the two vocabularies, whatever the size of the corpus, and all counts fit in each task.

No token of either side goes on after a space between two visible characters, so texts are cut there and
equal parts of a task are encoded once. The links of each text are stored, so that no text is encoded again
when the counts of the corpus are known.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import stored
from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

# How byte-level tokenizers cut a text before they merge bytes, and special tokens aside.
A_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_BORDER = re.compile(r"(?<=\S) (?=\S)")
KEPT_PARTS, KEPT_CHARS = 100_000, 8_000_000  # of encoded parts that a task remembers; more are encoded again
ROWS_AT_ONCE = 500
GROUPS_SCHEMA = "n_a long, n_b long, n_groups long, groups_sha256 string, same array<int>, a array<int>, b array<int>"


@dataclass
class TokenizerPair:
    """The contents of both files, small enough to send to every task, and what follows from their vocabularies."""

    b_model: bytes
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    same_bytes: np.ndarray  # for each id of A the id of B with the same bytes, or -1

    def encoders(self):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        ranks = {token: i for i, token in enumerate(self.a_bytes) if token}
        return (Encoding("a", pat_str=A_PATTERN, mergeable_ranks=ranks, special_tokens={}),
                SentencePieceProcessor(model_proto=self.b_model))


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if it's visible, else the next from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_tokenizers(a_path: str, b_path: str) -> TokenizerPair:
    """Read a ``tokenizers`` JSON file of a byte-level BPE and a ``sentencepiece`` model file."""
    from sentencepiece import SentencePieceProcessor
    with open(a_path, encoding="utf-8") as file:
        a = json.load(file)
    with open(b_path, "rb") as file:
        b_model = file.read()
    if a["normalizer"] or a["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True,
                                                 "use_regex": True}:
        raise ValueError(f"{a_path} isn't a plain byte-level BPE")
    letters, special = _byte_letters(), {token["id"] for token in a["added_tokens"]}
    vocabulary = a["model"]["vocab"]
    a_bytes = [b""] * (max(*vocabulary.values(), *special) + 1)
    for token, number in vocabulary.items():
        if number not in special:
            a_bytes[number] = bytes(letters[c] for c in token)
    b = SentencePieceProcessor(model_proto=b_model)
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    if any(re.search("[^▁]▁", piece) for piece in pieces):
        raise ValueError("tokens of the sentencepiece model go on after a space, so texts can't be cut there")
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else b"" if b.is_control(i) or b.is_unknown(i)
               else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    by_bytes = {token: i for i, token in reversed([*enumerate(b_bytes)]) if token}
    return TokenizerPair(b_model, a_bytes, b_bytes, np.array([by_bytes.get(t, -1) for t in a_bytes], np.int64))


class PartCache:
    """Aligned parts of texts, numbered in the order in which they were first met."""

    def __init__(self, pair: TokenizerPair):
        self.pair, (self.a, self.b) = pair, pair.encoders()
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in side], np.int64) for side in (pair.a_bytes, pair.b_bytes))
        self.same_names = [f"{i}|{j}" for i, j in enumerate(pair.same_bytes.tolist())]
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str | None] = []  # "a1,a2|b1;a3|b2" of each part, None where the bytes differ from the text's
        self.tokens = np.zeros((0, 2), np.int64)  # numbers of tokens of A and B
        self.links, self.starts = np.zeros((0, 2), np.int64), np.zeros(1, np.int64)  # linked ids, and where each part's begin
        self.one_to_one = np.zeros(0, bool)  # whether a link stands for one token each, with the same bytes

    def read(self, texts: list[str | None]) -> list[np.ndarray]:
        """The part numbers of each text, in order."""
        if len(self.numbers) > KEPT_PARTS or self.chars > KEPT_CHARS:
            self.clear()
        numbers, before = self.numbers, len(self.numbers)
        found = [np.array([numbers.setdefault(p, len(numbers)) for p in PART_BORDER.split(t)] if t else [], np.int64)
                 for t in texts]
        new = [*numbers][before:]
        for first in range(0, len(new), 20_000):
            self._align(new[first:first + 20_000])
        return found

    def _align(self, parts: list[str]) -> None:
        self.chars += sum(map(len, parts))
        a_ids = [self.a.encode_ordinary(" " + p) for p in parts]
        b_ids = self.b.encode(parts, num_threads=1)
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a_ids, b_ids))
        joined = lambda names, ids: b"".join(map(names.__getitem__, ids))
        exact = np.ones(len(parts), bool)
        if joined(self.pair.a_bytes, a.tolist()) != joined(self.pair.b_bytes, b.tolist()):
            exact = np.array([joined(self.pair.a_bytes, x) == joined(self.pair.b_bytes, y) for x, y in zip(a_ids, b_ids)], bool)
            a_ids, b_ids = ([ids if e else [] for ids, e in zip(side, exact)] for side in (a_ids, b_ids))
            a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a_ids, b_ids))
        sizes = np.column_stack([np.fromiter(map(len, side), np.int64) for side in (a_ids, b_ids)])
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        a_size, b_size = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        same = (a_size == 1) & (b_size == 1) & (self.pair.same_bytes[a[a_last]] == b[b_last])
        words = list(map(self.same_names.__getitem__, a[a_last].tolist()))
        others = np.flatnonzero(~same)
        a_names, b_names = (list(map(str, ids.tolist())) for ids in (a, b))
        spans = [(last[others] + more).tolist() for last, size in ((a_last, a_size), (b_last, b_size)) for more in (1 - size[others], 1)]
        for g, a_from, a_to, b_from, b_to in zip(others.tolist(), *spans):
            words[g] = ",".join(a_names[a_from:a_to]) + "|" + ",".join(b_names[b_from:b_to])
        # A part ends with the last of its A tokens, and there a group ends too.
        ends = np.searchsorted(a_last, np.cumsum(sizes[:, 0]) - 1, side="right")
        ends[np.cumsum(sizes[:, 0]) == 0] = 0
        starts = np.r_[0, ends[:-1]]
        self.groups += [";".join(words[s:e]) if ok else None for s, e, ok in zip(starts.tolist(), ends.tolist(), exact)]
        self.tokens = np.concatenate([self.tokens, sizes])
        self.links = np.concatenate([self.links, np.column_stack([a[a_last], b[b_last]])])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.one_to_one = np.concatenate([self.one_to_one, same])

    def whole(self, parts: np.ndarray) -> bool:
        """Whether a text with these parts has tokens."""
        return len(parts) > 0 and all(self.groups[p] is not None for p in parts.tolist())


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(values.astype(np.int32)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def _group_tokens(shared):
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = PartCache(shared.value)
        for rows in _slices(batches):
            found = [parts if cache.whole(parts) else parts[:0] for parts in cache.read(rows.column("text").to_pylist())]
            parts = np.concatenate(found)
            text = np.repeat(np.arange(len(found)), [len(p) for p in found])
            sizes = cache.starts[parts + 1] - cache.starts[parts]
            links = np.repeat(cache.starts[parts] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            of, same = np.repeat(text, sizes), cache.one_to_one[links]
            count = lambda rows_of_items: np.bincount(rows_of_items, minlength=len(found))
            tokens = np.zeros((len(found), 2), np.int64)
            np.add.at(tokens, text, cache.tokens[parts])
            digests = [hashlib.sha256(";".join([cache.groups[i] for i in p.tolist()]).encode()).hexdigest() if len(p) else ""
                       for p in found]
            others, n_others = cache.links[links[~same]], count(of[~same])
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(tokens[:, 0]), pa.array(tokens[:, 1]), pa.array(count(of)), pa.array(digests),
                 _lists(cache.links[links[same], 0], count(of[same])), _lists(others[:, 0], n_others),
                 _lists(others[:, 1], n_others)],
                ["id", *[field.split()[0] for field in GROUPS_SCHEMA.split(", ")]])
    return group


def token_groups(docs: DataFrame, tokenizers: TokenizerPair, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens and groups of each text, and its links: A's ids of one-to-one groups in ``same``, the others in ``a`` and ``b``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(_group_tokens(shared), f"id long, {GROUPS_SCHEMA}")


def _values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and the row of each."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(
        np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))


def _count_links(same_bytes: np.ndarray, width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_to_one = np.zeros(len(same_bytes), np.int64)
        keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _slices(batches):
            one_to_one += np.bincount(_values(batch.column("same"))[0], minlength=len(same_bytes))
            pairs, times = np.unique(_values(batch.column("a"))[0] * width + _values(batch.column("b"))[0], return_counts=True)
            keys, place = np.unique(np.r_[keys, pairs], return_inverse=True)
            before, sums = np.r_[sums, times], np.zeros(len(keys), np.int64)
            np.add.at(sums, place, before)
        ids = np.flatnonzero(one_to_one)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[ids, keys // width]), pa.array(np.r_[same_bytes[ids], keys % width]),
                                          pa.array(np.r_[one_to_one[ids], sums])], ["a", "b", "links"])
    return count


def link_counts(groups: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """How often each pair of ids is linked in all texts of :func:`token_groups`: ``a, b, links``."""
    counted = groups.select("same", "a", "b").mapInArrow(
        _count_links(tokenizers.same_bytes, len(tokenizers.b_bytes)), "a long, b long, links long")
    return counted.groupBy("a", "b").agg(F.sum("links").alias("links"))


def _weigh_links(counts, same_bytes: np.ndarray, width: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, links, best = counts.value
        for batch in _slices(batches):
            sums = np.zeros((batch.num_rows, 2), np.int64)
            same, text = _values(batch.column("same"))
            a, other_text = _values(batch.column("a"))
            pairs = np.r_[same * width + same_bytes[same], a * width + _values(batch.column("b"))[0]]
            at = np.searchsorted(keys, pairs)
            np.add.at(sums, np.r_[text, other_text], np.column_stack([best[at], links[at]]))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("id", "n_a", "n_b", "n_groups", "n_groups")], pa.array(sums[:, 0]),
                 pa.array(sums[:, 1]), batch.column("groups_sha256")],
                ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    return weigh


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token groups of each text, and how usual its links are among those of all texts.

    Returns for each row ``id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` links whose count
    is the highest of their B id, ``count_sum`` of the counts of its links, and ``groups_sha256`` of the ids of
    all groups, written as ``a1,a2|b1;a3|b2``. Null and empty texts, and those that B doesn't keep byte for
    byte, have no tokens: zeros and an empty digest. Repeated rows count each time; other columns aren't read.
    """
    groups = stored(token_groups(docs, tokenizers, id_column, text_column), "token_groups")
    # At most as many pairs as tokens have endings in the other vocabulary.
    found, width = link_counts(groups, tokenizers).toPandas(), len(tokenizers.b_bytes)
    found = found.assign(key=found["a"] * width + found["b"]).sort_values("key")
    best = found["links"] == found.groupby("b")["links"].transform("max")
    counts = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy(np.int64) for column in (found["key"], found["links"], best)])
    return groups.mapInArrow(
        _weigh_links(counts, tokenizers.same_bytes, width),
        "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
