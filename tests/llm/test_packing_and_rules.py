"""Bucket limits against all choices; quality statistics and rules; licences and their inheritance."""

import itertools
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelkit.llm.length_packing import best_limits, pack_by_length
from reelkit.llm.license_scan import scan_licenses
from reelkit.llm.quality_rules import fit_quality_rules, rejected_by, text_statistics
from tests.llm.odd_rows import documents


def test_limits_have_the_least_padding():
    rng = random.Random(1)
    for _ in range(40):
        counts = np.array([rng.choice((0, 0, 1, 5, 40)) for _ in range(8)])
        padded = lambda limits: sum(n * (min(x for x in limits if x >= i) + 1) for i, n in enumerate(counts))
        best = min(padded((*some, 7)) for some in itertools.combinations(range(7), 2))
        found = best_limits(counts, 3)
        assert len(found) <= 3 and found[-1] == 7 and padded(found) == best


def test_batches_keep_to_the_budget_and_lose_nothing(spark):
    docs = documents(spark, [(i, "é" * (i % 90)) for i in range(500)] + [(1, "é"), (1000, "x" * 30_000), (2000, None)])
    packed = pack_by_length(docs, context_tokens=1024, buckets=4, batch_tokens=4096).collect()
    tokens = Counter()
    for row in packed:
        tokens[row.doc_id] += row.n_tokens
        assert row.n_tokens <= row.bucket_tokens
    want = Counter({i: 2 * (i % 90) for i in range(500) if i % 90}) + Counter({1: 2, 1000: 30_000})
    assert tokens == want
    assert all(sum(r.bucket_tokens for r in packed if r.batch_id == b) <= 4096 for b in {r.batch_id for r in packed})
    assert pack_by_length(documents(spark, [])).isEmpty()


def expected_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_statistics(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices(["a", "b", " ", "  ", "\n", "\t", "\x0b", "#", "é", "\xa0"], k=rng.randint(0, 60)))) for i in range(300)]
    rows += [(1000, None), (1001, "a b c " * 3000)]
    found = documents(spark, rows).select("doc_id", text_statistics(F.col("text")).alias("s")).collect()
    texts = dict(rows)
    for row in found:
        assert tuple(row.s)[:5] == expected_statistics(texts[row.doc_id]), repr(texts[row.doc_id])


def test_rules_find_poor_texts(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("abcdefghijklmnop", k=80)) + " ###" * 30 * (i % 4 == 0), int(i % 4 != 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = fit_quality_rules(docs.drop("quality"), docs.where("doc_id < 200").select("doc_id", "quality"))
    verdict = rejected_by(rules, text_statistics(F.col("text"))).isNull().cast("int")
    assert docs.where("doc_id >= 200").where(verdict != F.col("quality")).isEmpty()
    assert fit_quality_rules(docs.drop("quality"), docs.limit(0)) == []


def test_licenses(spark):
    apache = "Licensed under the Apache License, Version 2.0."
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/code.py", "some code"), ("a/b/other.py", f"x = 1\n# {apache}\ny = 2"),
        ("d/code.py", "All about licenses and the apache helicopter."), ("d/e/COPYING.txt", apache), ("d/e/f.py", None), ("d/e/f.py", None),
        (None, apache), ("top.py", "")], "path string, text string").selectExpr("*", "1 AS license", "2 AS word")
    found = {r.path: (r.license, r.inherited_from) for r in scan_licenses(files).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/c/code.py": ("MIT", "a/LICENSE"), "a/b/other.py": ("Apache-2.0", None),
                     "d/code.py": (None, None), "d/e/COPYING.txt": ("Apache-2.0", None), "d/e/f.py": ("Apache-2.0", "d/e/COPYING.txt"),
                     "top.py": (None, None)}
    assert scan_licenses(files.limit(0)).isEmpty()


def test_licenses_across_lines_and_in_license_files(spark):
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    texts = {
        "GPL-3.0": [header.format(3), header.format(3).replace("\n#", ""), "This work is licensed under the GNU General\nPublic License, version 3",
                    "  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc."],
        "GPL-2.0": [header.format(2)],
        "LGPL-3.0": [header.format(3).replace("General", "Lesser General")],
        "Apache-2.0": ["x = 1\n# Licensed under the Apache\n# License, Version 2.0 (the License);\ny = 2"],
        "MIT": ["MIT License\n\nCopyright (c) 2020 A", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                "and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use"],
        "BSD-3-Clause": ["Copyright (c) 2020 A. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
                         "modification, are permitted provided that the following conditions are met:"],
        None: ["We compared the MIT License with others, and some rights are reserved for later.", "mit\nMit mit"],
    }
    rows = [(f"{name}{i}/a", text, name) for name, own in texts.items() for i, text in enumerate(own)]
    found = {r.path: r.license for r in scan_licenses(spark.createDataFrame(rows, "path string, text string, want string")).collect()}
    assert found == {path: name for path, _, name in rows}
    below = spark.createDataFrame([("a/LICENSE", texts["GPL-3.0"][3]), ("a/b/c.py", "x = 1")], "path string, text string")
    assert {r.license for r in scan_licenses(below).collect()} == {"GPL-3.0"}
