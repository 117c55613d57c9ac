"""An FM-index over the word ids of a shard, which lists all phrases up to a number of words with their counts.

Rows are the positions of the sequence, sorted by the words that start there; the positions of a phrase are an
interval of rows. The index is built for phrases of bounded length, so rows are sorted by that many words only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

BREAK = 0  # the id between pieces of text: no phrase holds it


class PhraseIndex:
    """Index of a sequence of word ids; ``depth``, a power of two, is the length of the longest phrases that it lists."""

    def __init__(self, ids: np.ndarray, depth: int = 4):
        ids = np.r_[ids, BREAK].astype(np.int64)
        key, words = ids, 1
        while words < depth:  # sort by 1, 2, 4, ... words
            rank = key if words == 1 else np.unique(key, return_inverse=True)[1]
            key = rank * (int(rank.max()) + 1) + np.roll(rank, -words)
            words *= 2
        self.depth, self.position = depth, np.argsort(key, kind="stable")
        row = np.empty(len(ids), np.int64)
        row[self.position] = np.arange(len(ids))
        self.first_word = ids[self.position]
        self.step_back = row[self.position - 1]  # the row that starts one word earlier; its first word is the row's BWT entry

    def phrases(self, wanted: Callable[[int, np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (number of words, first positions, counts) for all phrases of one word, of two words and so on.

        ``wanted(number of words, positions)`` tells which phrases to keep. Intervals are extended to the left and
        to the right from kept phrases only, so a phrase is left out with any part of it.
        """
        rows = np.flatnonzero(self.first_word != BREAK)
        tail = interval = np.zeros(len(self.first_word), np.int64)
        for words in range(1, self.depth + 1):
            # A longer phrase begins in the interval of its first words, and one step before that of its last words.
            rows = rows[tail[rows] >= 0]
            if not len(rows):
                return
            first, last = self.first_word[rows], tail[rows]
            starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (last[1:] != last[:-1])])
            positions, counts = self.position[rows[starts]], np.diff(np.r_[starts, len(rows)])
            kept = np.ones(len(starts), bool) if wanted is None else wanted(words, positions)
            yield words, positions[kept], counts[kept]
            interval = np.repeat(np.where(kept, np.arange(len(starts)), -1), counts)
            rows, interval = rows[interval >= 0], interval[interval >= 0]
            tail = np.full(len(self.first_word), -1)
            tail[self.step_back[rows]] = interval
