"""Hashes against plain string functions."""

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkit.llm import word_hashing as wh

TEXT = st.text(st.sampled_from("aAbB é\t\n\x0b\x85\xa0.😀"), max_size=40)


def hashes_by_text(texts):
    return [words[a:b].tolist() for _, words, bounds in wh.hashed_texts(pa.array(texts, pa.string()))
            for a, b in zip(bounds, bounds[1:])]


def test_memory_of_a_very_long_text():
    # In a process of its own, as the peak of a process never falls.
    code = """
import resource, pyarrow as pa
from reelkit.llm import word_hashing as wh
column = pa.array(["some words of a long text " * 1_200_000])
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
for _, words, bounds in wh.hashed_texts(column):
    assert [len(s) for s in wh.shingle_sets(words, bounds)] == [6]
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert int(done.stdout) < 300


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | TEXT, min_size=1, max_size=6), st.sampled_from([3, 7, 1 << 18]))
def test_equal_words_and_only_those_have_equal_hashes(texts, chunk_bytes):
    expected = [[w.translate({ord("A"): "a", ord("B"): "b"}) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] for t in texts]
    whole = hashes_by_text(texts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(wh, "CHUNK_BYTES", chunk_bytes)
        hashes = hashes_by_text(texts)
    assert hashes == whole
    assert [len(x) for x in hashes] == [len(x) for x in expected]
    pairs = {pair for h, e in zip(hashes, expected) for pair in zip(h, e)}
    assert len(pairs) == len({h for h, _ in pairs}) == len({e for _, e in pairs})


def test_shingles_of_short_texts():
    column = pa.array(["a b c d e f", "a b", "", None, "a b c d e a b c d e"])
    sets = [s for _, words, bounds in wh.hashed_texts(column) for s in wh.shingle_sets(words, bounds)]
    assert [len(s) for s in sets] == [2, 1, 0, 0, 5]
    assert np.isin(sets[0][:1], sets[4]).any() or np.isin(sets[0][1:], sets[4]).any()
