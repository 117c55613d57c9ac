"""Hash the words of whole columns of text at once with numpy.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Equal words get equal 64-bit
hashes in every process. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

CHUNK_BYTES = 1 << 18  # of text that is hashed at once
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[[9, 10, 11, 12, 13, 32]] = 0
    return table


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < CHUNK_BYTES:
        for name, base in (("up", _BASE), ("down", _INVERSE_BASE)):
            steps = np.full(CHUNK_BYTES, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _word_sums(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unmixed hashes and starts of all words of a chunk, and whether each byte is in a word."""
    values = _byte_values()[data]
    in_word = values != 0
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    begins[text_starts] = in_word[text_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, in_word
    up, down = _power_tables()
    return np.add.reduceat(values * up[:len(data)], starts) * down[starts], starts, in_word


def _long_text(data: np.ndarray) -> np.ndarray:
    """Hashes of the words of one text, chunk by chunk; a word may run over any number of chunks."""
    found, open_sum, open_bytes = [], np.uint64(0), 0
    for first in range(0, len(data), CHUNK_BYTES):
        sums, starts, in_word = _word_sums(data[first:first + CHUNK_BYTES], np.zeros(0, np.int64))
        if open_bytes and in_word[0]:
            sums[:1] = open_sum + sums[:1] * np.uint64(pow(int(_BASE), open_bytes, 1 << 64))
        elif open_bytes:
            found.append(np.array([open_sum], np.uint64))
            open_bytes = 0
        if in_word[-1]:
            open_bytes = len(in_word) - int(starts[-1]) + (open_bytes if starts[-1] == 0 else 0)
            open_sum, sums = sums[-1], sums[:-1]
        else:
            open_bytes = 0
        found.append(sums)
    if open_bytes:
        found.append(np.array([open_sum], np.uint64))
    return mix(np.concatenate(found))


def hashed_texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, where the words of each text begin and the last ones end) for runs of rows.

    A run has CHUNK_BYTES of text at most, or is a single longer text.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        text, own = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        if len(text) > CHUNK_BYTES:
            words = _long_text(text)
            yield first, words, np.array([0, len(words)])
        else:
            sums, starts, _ = _word_sums(text, own[:-1][own[:-1] < len(text)])
            yield first, mix(sums), np.searchsorted(starts, own)
        first = last


def window_hashes(words: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """A hash for each window of words, over the given positions of the window only."""
    n = len(words) - max(positions)
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for rank, position in enumerate(positions):
        total += words[position:position + n] * np.uint64((2 * rank + 3) * 0xD6E8FEB86659FD93 % (1 << 64) | 1)
    return mix(total)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    windows = window_hashes(words, tuple(range(size)))
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= size:
            yield np.unique(windows[first:last - size + 1])
        elif last > first:
            yield window_hashes(words[first:last], tuple(range(last - first))) ^ np.uint64(last - first)
        else:
            yield np.zeros(0, np.uint64)
