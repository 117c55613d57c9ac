"""Aligned tokens against whole texts encoded at once and compared byte by byte."""

import functools
import hashlib
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelkit.llm import token_alignment as ta
from tests.llm.odd_rows import documents

TEXTS = ["The cat sat on the mat, didn't it?", "the  cat\n sat on\tthe mat ", " ", "  x", "naïve café 日本語 text 😀 ok", None, "",
         "under▁score", "<s> tags </s> <|endoftext|> <0x41>", "12345 67.89 a1b2", "a b c　d ​ e", "cat " * 3000,
         "x" * 5000, "nul\x00 byte \x85 next", "The cat sat on the mat, didn't it?"]


@functools.cache
def encoders(folder):
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def cache(pair):
    return ta.PartCache(pair)


def whole_text_groups(pair, text):
    """Groups of ids of both sides, from one call of each tokenizer for the whole text."""
    a_encoder, b_encoder = encoders(os.environ["TOKENIZER_DIR"])
    if not text:
        return []
    sides = [a_encoder.encode(" " + text, add_special_tokens=False).ids, b_encoder.encode(text)]
    ends = []
    for ids, names in zip(sides, (pair.a_bytes, pair.b_bytes)):
        if b"".join(names[i] for i in ids) != (" " + text).encode():
            return []
        total, own = 0, []
        for i in ids:
            total += len(names[i])
            own.append(total)
        ends.append(own)
    groups, first = [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        last = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((sides[0][first[0]:last[0]], sides[1][first[1]:last[1]]))
        first = last
    return groups


def expected(pair, texts):
    groups = [whole_text_groups(pair, t) for t in texts]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = []
    for number, g in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in g]
        named = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        rows.append((number, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links),
                     sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
                     hashlib.sha256(named.encode()).hexdigest() if g else ""))
    return rows


def test_same_as_whole_texts(spark, pair, monkeypatch):
    texts = [t if t is None or len(t) < 4000 else t[:1500] for t in TEXTS]
    docs = documents(spark, list(enumerate(texts)))
    want = expected(pair, texts)
    assert sorted(map(tuple, ta.align_tokens(docs, pair).collect())) == want
    assert want[7][1:] == (0, 0, 0, 0, 0, 0, "") and want[0][1] > 0
    monkeypatch.setattr(ta, "KEPT_PARTS", 1)
    monkeypatch.setattr(ta, "ROWS_AT_ONCE", 2)  # parts are forgotten and encoded again
    assert sorted(map(tuple, ta.align_tokens(docs.coalesce(1), pair).collect())) == want


@settings(max_examples=150, deadline=None)
@given(text=st.text(st.sampled_from("aB é\n\t 　▁'.1日😀\x1c̈<s>"), max_size=30))
def test_parts_give_the_tokens_of_the_whole(pair, cache, text):
    parts = cache.read([text])[0]
    want = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in whole_text_groups(pair, text))
    assert (";".join(cache.groups[p] for p in parts) if cache.whole(parts) else "") == want


def test_odd_and_no_rows(spark, pair):
    rows = {(r.id, r.n_a > 0) for r in ta.align_tokens(documents(spark), pair).collect()}
    assert rows == {(1, True), (2, False), (3, False), (None, True), (4, True), (5, True), (6, True), (7, True)}
    assert ta.align_tokens(documents(spark, []), pair).isEmpty()
