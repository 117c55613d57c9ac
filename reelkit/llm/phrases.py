"""Find phrases whose words stand together more often than their parts would suggest.

Texts are dealt to shards of bounded size, which are stored as word ids. An FM-index of each shard lists its
phrases, and their counts are summed over all shards. A phrase is frequent only if all its parts are, so frequent
words, pairs and triples are found one after the other, by hash. These passes only leave out what can't reach
the least count: the last pass counts the phrases themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.llm.bit_maps import bit_map, in_bit_map
from reelkit.llm.phrase_index import BREAK, PhraseIndex
from reelkit.llm.storage import stored
from reelkit.llm.word_hashing import mix
from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

LEAST_COUNT = 30
PHRASE_WORDS = 4
COVERED_PERCENT = 80  # a phrase isn't listed if a longer one makes up this share of it
LISTED = 2000  # for each language
SHARD_WORDS = 1_000_000
BREAKS = b".,;:!?\n\x0b\x0c\r"
TOKEN = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
PIECE_BYTES = 1 << 20  # of a text that is cut into words at once
_BORDER = re.compile(rb"[ \t.,;:!?\n-\r]")
SHARD_SCHEMA = "lang string, ids binary, words binary"


class WordNumbers(dict):
    """Words of a shard numbered from 1 on as they come; all breaks are number 0."""

    def __init__(self):
        super().__init__({bytes([b]): BREAK for b in BREAKS})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) - len(BREAKS) + 1
        return number


def word_ids(text: bytes, numbers: WordNumbers) -> Iterator[np.ndarray]:
    """The ids of the words and breaks of a text, in parts of bounded size, and a break at its end."""
    first = 0
    while first < len(text):
        border = _BORDER.search(text, first + PIECE_BYTES)
        last = border.start() if border else len(text)
        tokens = TOKEN.findall(text[first:last].lower())  # of bytes only A-Z change
        yield np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens))
        first = last
    yield np.array([BREAK], np.int32)


def _deal_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each language of each shard: word ids, and the words in the order of their ids."""
    def finished() -> pa.RecordBatch:
        ids = [np.concatenate(parts).tobytes() for _, parts in shard.values()]
        words = [b" ".join([*numbers][len(BREAKS):]) for numbers, _ in shard.values()]
        return pa.RecordBatch.from_arrays([pa.array([*shard], pa.string()), pa.array(ids, pa.binary()), pa.array(words, pa.binary())],
                                          ["lang", "ids", "words"])

    shard, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            numbers, ids = shard.setdefault(lang, (WordNumbers(), []))
            for part in word_ids(text.as_py() or b"", numbers):
                ids.append(part)
                size += len(part)
            if size >= SHARD_WORDS:
                yield finished()
                shard, size = {}, 0
    yield finished()


class Shard:
    """The words of a language in a shard, and hashes of its phrases that are the same in all shards."""

    def __init__(self, lang: str, ids: bytes, words: bytes):
        self.lang, self.ids, self.words = lang, np.frombuffer(ids, np.int32), [b"", *words.split(b" ")] if words else [b""]
        seed = xxhash.xxh64_intdigest(lang.encode())
        self.word_hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.words], np.uint64)
        self.n_words = int(np.count_nonzero(self.ids != BREAK))

    def hashes(self, words: int, positions: np.ndarray) -> np.ndarray:
        total = np.zeros(len(positions), np.uint64)
        for i in range(words):
            total = mix(total + self.word_hashes[self.ids[positions + i]])
        return total

    def phrases(self, longest: int, frequent: list) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(number of words, positions, counts) of phrases up to a length whose parts are all in the bit maps of their length."""
        if frequent:  # words that are in no frequent phrase become breaks, and single breaks stand for runs of them
            kept = in_bit_map(frequent[0].value, mix(self.word_hashes))[self.ids] & (self.ids != BREAK)
            ids = np.where(kept, self.ids, BREAK)
            self.ids = ids[kept | (np.r_[BREAK, ids[:-1]] != BREAK)]
        wanted = lambda n, at: (in_bit_map(frequent[n - 1].value, self.hashes(n, at)) if 1 < n <= len(frequent)
                                else np.ones(len(at), bool))
        return PhraseIndex(self.ids, 1 << (longest - 1).bit_length()).phrases(wanted)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for row in zip(*[batch.column(c) for c in ("lang", "ids", "words")]):
            yield Shard(*[value.as_py() for value in row])


def pack_keys(keys: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """32-bit keys, each as often as given, as (first 10 bits, packed rest): two bytes for each key in the main."""
    keys = np.sort(np.repeat(keys, times))
    parts = keys >> np.uint32(22)
    starts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]]) if len(keys) else parts
    for part, own in zip(parts[starts].tolist(), np.split(keys, starts[1:])):
        sizes = np.bincount((own >> np.uint32(16) & np.uint32(63)).astype(np.int64), minlength=64)
        yield part, sizes.astype(np.uint32).tobytes() + own.astype(np.uint16).tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    """The last 22 bits of the keys."""
    sizes = np.frombuffer(packed, np.uint32, 64)
    return np.repeat(np.arange(64) << 16, sizes) + np.frombuffer(packed, np.uint16, offset=256)


def _pack_hashes(words: int, frequent: list, least: int):
    """Hashes of the phrases of a number of words; one that occurs ``least`` times in the shard needs no higher count."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            for n, at, times in shard.phrases(words, frequent):
                if n == words:
                    rows = [*pack_keys(shard.hashes(n, at).astype(np.uint32), np.minimum(times, least))]
                    yield pa.RecordBatch.from_arrays([pa.array([part for part, _ in rows], pa.int32()),
                                                      pa.array([keys for _, keys in rows], pa.binary())], ["part", "keys"])
    return pack


def _frequent_hashes(least: int):
    """Hashes that occur often enough, from rows in the order of ``part``: only the counts of one part are held at a time."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(1 << 22, np.int64)

        def finished() -> pa.RecordBatch:
            found = np.flatnonzero(counts >= least)
            counts[:] = 0
            return pa.RecordBatch.from_arrays([pa.array(found + ((current or 0) << 22))], ["hash"])

        for batch in batches:
            for part, keys in zip(batch.column("part").to_pylist(), batch.column("keys")):
                if part != current:
                    yield finished()
                    current = part
                np.add.at(counts, unpack_keys(keys.as_py()), 1)
        yield finished()
    return select


def _count_phrases(frequent: list):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            names = pa.array(shard.words, pa.binary())
            found = [(0, pa.array([b""], pa.binary()), np.array([shard.n_words]))]
            for n, at, times in shard.phrases(PHRASE_WORDS, frequent):
                phrases = pc.binary_join_element_wise(*[names.take(pa.array(shard.ids[at + i])) for i in range(n)], b" ")
                found.append((n, phrases, times))
            for n, phrases, times in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.lang] * len(times), pa.string()), pa.array(np.full(len(times), n, np.int32)),
                     phrases.cast(pa.string()), pa.array(times)], ["lang", "words", "phrase", "times"])
    return count


def phrase_counts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = LEAST_COUNT) -> DataFrame:
    """How often each phrase of one to four words occurs in the texts of a language, if at least ``least`` times.

    Returns ``lang, words, phrase, times``, and for each language a row with an empty phrase of no words that
    counts all words. A-Z count as a-z; phrases don't cross ``.,;:!?`` and line ends. A null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_column).cast("string").cast("binary").alias("text"))
    shards = stored(texts.mapInArrow(_deal_to_shards, SHARD_SCHEMA), "word_shards", compression="zstd")
    frequent = []
    for words in range(1, PHRASE_WORDS):
        packed = shards.mapInArrow(_pack_hashes(words, [*frequent], least), "part int, keys binary")
        found = packed.repartition("part").sortWithinPartitions("part").mapInArrow(_frequent_hashes(least), "hash long")
        frequent.append(docs.sparkSession.sparkContext.broadcast(bit_map(found)))
    counted = shards.mapInArrow(_count_phrases(frequent), "lang string, words int, phrase string, times long")
    sums = counted.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times"))
    found = stored(sums.where((F.col("times") >= least) | (F.col("words") == 0)), "phrase_counts")
    for bits in frequent:
        bits.unpersist()
    return found


def collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = LEAST_COUNT,
                 covered_percent: int = COVERED_PERCENT, listed: int = LISTED) -> DataFrame:
    """The first ``listed`` phrases of two to four words of each language, by how closely their parts belong together.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase occurs ``a`` times among ``n`` words, its
    parts ``l`` and ``r`` times, cut where ``score = floor(2000000 * a / (l + r))`` is lowest, after as few words
    as possible. A phrase is left out if a longer one that holds it makes up ``covered_percent`` of its occurrences.
    Null and empty texts have no phrases; repeated rows count each time; other columns aren't read.
    """
    counts = phrase_counts(docs, text_column, lang_column, least)
    phrases = counts.where("words >= 2")
    split = F.split("phrase", " ")
    part = lambda start, length: F.concat_ws(" ", F.slice(split, start, length))

    inner = F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))
    covering = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("times").alias("longer"))
                .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    open_phrases = phrases.join(covering, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("times")))

    cuts = F.flatten(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.array(
        F.struct(k.alias("k"), F.lit(True).alias("is_first"), part(F.lit(1), k).alias("part")),
        F.struct(k.alias("k"), F.lit(False).alias("is_first"), part(k + 1, F.col("words") - k).alias("part")))))
    sides = open_phrases.select("lang", "phrase", F.col("times").alias("a"), F.explode(cuts).alias("cut")).select(
        "lang", "phrase", "a", "cut.*")
    part_counts = counts.select("lang", F.col("phrase").alias("part"), "times")
    cut = (sides.join(part_counts, ["lang", "part"]).groupBy("lang", "phrase", "a", "k")
           .agg(F.max(F.when(F.col("is_first"), F.col("times"))).alias("l"),
                F.max(F.when(~F.col("is_first"), F.col("times"))).alias("r")))
    score = F.expr("(CAST(a AS DECIMAL(38, 0)) * 2000000) DIV (CAST(l AS DECIMAL(38, 0)) + r)")
    scored = (cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.*"))

    best_first = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best_first)
    first = scored.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= listed)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("long"))
    totals = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    return (ranked.where(F.col("rank") <= listed).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
