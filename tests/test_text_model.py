"""TF-IDF weights and cosine neighbours on small hand-made documents."""

import math

import pytest

from reelkit.functions.text import english_stop_words


def _docs(spark, rows):
    return spark.createDataFrame(rows, "id long, text string")


def test_stop_list_has_318_words():
    words = english_stop_words()
    assert len(words) == 318 and len(set(words)) == 318
    assert list(words) == sorted(words)
