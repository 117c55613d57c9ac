"""Components of near copies against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from reelkit.llm import shingle_join
from reelkit.llm.components import connected_components
from tests.llm.odd_rows import documents


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    smallest = {x: min(rows[i][0] for i in range(len(rows)) if label[i] == x) for x in label}
    return sorted((rows[i][0], len(sets[i]), smallest[label[i]]) for i in range(len(rows)))


def mutated_copies(seed=3, groups=6, copies=25):
    rng = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((6, 40, 150)))]
        for _ in range(copies):
            words = [f"x{rng.randrange(10**6)}" if rng.random() < rng.choice((0, 0.01, 0.03)) else w for w in base]
            rows.append((len(rows) + 1, " ".join(words)))
    rng.shuffle(rows)
    return rows


def test_same_components_as_all_pairs(spark, monkeypatch):
    rows = mutated_copies() + [(900, "a b c"), (901, "A b  c"), (902, "a b d"), (903, "a"), (904, "")]
    want = brute_force(rows)
    found = shingle_join.near_copy_components(documents(spark, rows))
    assert sorted(map(tuple, found.select("id", "n_shingles", "component_id").collect())) == want
    monkeypatch.setattr(shingle_join, "TREE_POINTS", 5)  # every group of copies is split into blocks
    found = shingle_join.near_copy_components(documents(spark, rows))
    assert sorted(map(tuple, found.select("id", "n_shingles", "component_id").collect())) == want


def test_odd_and_no_rows(spark):
    found = shingle_join.near_copy_components(documents(spark))
    rows = [(r.id, r.n_shingles, r.component_id) for r in found.collect()]
    assert sorted(rows, key=str) == sorted([(1, 6, 1), (1, 6, 1), (2, 0, 2), (3, 0, 3), (None, 1, None), (4, 0, 4), (5, 1, 5),
                                            (6, 1, 6), (7, 1, 7)], key=str)
    assert shingle_join.near_copy_components(documents(spark, [])).isEmpty()


def test_components_of_a_long_path_and_a_star(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.range(101, 160).select("id", F.lit(100).cast("long")))
    found = {r.vertex: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys(range(100, 160), 100)}
