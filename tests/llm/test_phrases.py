"""Phrase counts and collocations against plain counting of all phrases."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkit.llm import phrases as ph
from reelkit.llm.phrase_index import PhraseIndex
from tests.llm.odd_rows import documents


def plain_counts(rows):
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und", ""] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", " ".join(words[i:i + n])) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(rows, least, listed):
    counts = plain_counts(rows)
    found = {}
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        if len(words) < 2 or a < least:
            continue
        longer = [n for (other, p), n in counts.items() if other == lang and n >= least and len(p) > len(phrase)
                  and f" {phrase} " in f" {p} "]
        if any(100 * n >= 80 * a for n in longer):
            continue
        cuts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, k = min((2_000_000 * a // (x + y), k) for k, (x, y) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, phrase.encode(), *cuts[k]))
    return sorted((lang, rank, p.decode(), -a, x, y, counts[lang, ""], -score) for lang, own in found.items()
                  for rank, (score, a, p, x, y) in enumerate(sorted(own)[:listed], 1))


def invented_rows(seed=5):
    rng = random.Random(seed)
    names = ["new york", "New York city", "ice cream", "the", "a", "of", "É", "éa", "x\x85y", "a\xa0b"]
    return [(rng.choice(["en", "fr", None]), "".join(rng.choice(names) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"])
                                                     for _ in range(rng.randrange(60)))) for _ in range(120)]


def test_same_as_plain_counting(spark, monkeypatch):
    rows = invented_rows() + [("en", None), ("en", ""), ("de", "!?")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS words", "2 AS phrase", "3 AS n")
    for listed in (2000, 7):
        got = ph.collocations(docs, least=8, listed=listed).collect()
        want = plain_collocations(rows, 8, listed)
        assert sorted(map(tuple, got)) == want and len(want) >= 15
    monkeypatch.setattr(ph, "SHARD_WORDS", 50)
    monkeypatch.setattr(ph, "PIECE_BYTES", 10)
    assert sorted(map(tuple, ph.collocations(docs, least=8).collect())) == plain_collocations(rows, 8, 2000)


def test_odd_and_no_rows(spark):
    found = ph.collocations(documents(spark).selectExpr("*", "NULL AS lang")).collect()
    assert [(r.lang, r.phrase, r.a) for r in found] == [("und", "word word word word", 59_997)]
    assert ph.collocations(documents(spark, []).selectExpr("*", "'en' AS lang")).isEmpty()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_index_lists_every_phrase(ids):
    index, found = PhraseIndex(np.array(ids, np.int64), 4), Counter()
    for words, positions, counts in index.phrases():
        found.update({tuple(ids[p:p + words]): n for p, n in zip(positions.tolist(), counts.tolist())})
    want = Counter(tuple(ids[i:i + n]) for n in range(1, 5) for i in range(len(ids) - n + 1) if 0 not in ids[i:i + n])
    assert found == want


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(0, 2**32 - 1), st.integers(1, 40), max_size=30))
def test_packed_keys_keep_their_counts(times):
    found = Counter()
    for part, packed in ph.pack_keys(np.array([*times], np.uint32), np.array([*times.values()], np.int64)):
        found.update((ph.unpack_keys(packed) + (part << 22)).tolist())
    assert found == times
