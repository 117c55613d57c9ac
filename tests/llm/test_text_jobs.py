"""Jobs over the documents of a folder, against plain calculations of the same rows."""

import hashlib
import os

import pytest

from reelkit.llm import jobs
from reelkit.sources.tables import read_table
from tests.llm.test_phrases import plain_collocations
from tests.llm.test_token_alignment import expected


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return sorted(((r.doc_id, r.text or "", r.lang) for r in read_table(spark, sf0001, "documents").collect()))


def test_fingerprints(spark, sf0001, texts):
    found = {r.doc_id: r for r in jobs.document_fingerprints(spark, sf0001).collect()}
    assert len(found) == len(texts)
    for (doc_id, text, _), (_, following, _) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    long = [found[i] for i, text, _ in texts if len(text) > 200]
    assert sum(r.near_edited > r.near_next for r in long) >= 0.97 * len(long)
    assert all(0 <= x <= 1 for r in found.values() for x in (r.near_edited, r.near_next))


def test_collocations(spark, sf0001, texts):
    found = sorted(map(tuple, jobs.document_collocations(spark, sf0001).collect()))
    assert found == plain_collocations([(lang, text) for _, text, lang in texts], 30, 2000)


def test_aligned_tokens(spark, sf0001, texts, pair):
    found = sorted(map(tuple, jobs.aligned_tokens(spark, sf0001, os.environ["TOKENIZER_DIR"]).collect()))
    want = expected(pair, [text for _, text, _ in texts])
    assert found == [(doc_id, *row[1:]) for (doc_id, _, _), row in zip(texts, want)]
