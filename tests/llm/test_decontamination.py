"""Benchmark passages that are copied, altered or only touched."""

import itertools

from reelkit.llm.decontamination import MASKS, benchmark_leaks
from tests.llm.odd_rows import documents

ITEM = [f"item{i}" for i in range(30)]
SHORT = [f"short{i}" for i in range(10)]


def test_masks_survive_any_four_replaced_words_of_twenty():
    for length, replaced in ((20, 4), (10, 2)):
        for lost in itertools.combinations(range(length), replaced):
            assert any(not set(lost) & {at + p for p in mask} for mask in MASKS for at in range(length - max(mask)))


def test_leaks(spark):
    fill = " ".join(f"fill{i}" for i in range(50))
    altered = [w if i % 5 else "other" for i, w in enumerate(ITEM)]
    docs = documents(spark, [
        (1, f"{fill} {' '.join(ITEM).upper()} {fill}"), (2, f"{fill} {' '.join(altered)}"), (3, " ".join(ITEM[5:25])),
        (4, f"{fill} {' '.join(ITEM[:12])} {fill}"), (5, " ".join(SHORT)), (6, " ".join(SHORT[:7])), (7, fill), (8, None)])
    benchmark = spark.createDataFrame([(1, " ".join(ITEM)), (2, " ".join(SHORT)), (3, "too short"), (4, None), (2, " ".join(SHORT))],
                                      "item_id long, text string")
    found = {(r.id, r.item_id): (r.equal_words, r.window_words) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): (20, 20), (2, 1): (16, 20), (3, 1): (20, 20), (5, 2): (10, 10)}


def test_odd_and_no_rows(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    assert [r.id for r in benchmark_leaks(documents(spark), benchmark).collect()] == [1]
    assert benchmark_leaks(documents(spark, []), benchmark).isEmpty()
    assert benchmark_leaks(documents(spark), benchmark.limit(0)).isEmpty()


def test_short_items_with_replaced_words(spark):
    words = SHORT[:8]
    docs = [(i, " ".join(["fill", *(w if at != i else "other" for at, w in enumerate(words)), "fill"])) for i in range(9)]
    docs += [(20, " ".join(SHORT[:5])), (21, " ".join(SHORT[:4]))]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(SHORT[:5])), (3, " ".join(SHORT[:4]))], "item_id long, text string")
    found = {(r.id, r.item_id) for r in benchmark_leaks(documents(spark, docs), benchmark).collect()}
    assert {i for i, item in found if item == 1} == set(range(9))
    assert (20, 2) in found and not {item for _, item in found} & {3}
