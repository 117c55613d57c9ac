"""Find the licence of each file: by notices in its text, or from the nearest directory above it.

Lines, sentences and runs of words across their ends are compared with notice templates by the
cosine of their TF-IDF vectors. Files without a notice inherit the licence of the closest ancestor
directory that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.llm.storage import stored

LEAST_COSINE = 0.8
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)([.-][^/]*)?$"
MOSTLY = 0.9  # share of its characters in notices that makes any file a licence file
LEAST_RUN = 5  # words; shorter templates are found as a whole line or sentence only, as prose mentions them
RESERVED = "Proprietary"  # counts only without another notice, as free licences reserve rights too

_GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
               "Foundation, either version {} of the License, or (at your option) any later version")

# Notices as authors write them, and titles and opening passages of licence files, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License",
                   "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "MIT License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "ISC License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3",
                _GNU_HEADER.format("General Public License", "3"), "GNU General Public License Version 3, 29 June 2007"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                _GNU_HEADER.format("General Public License", "2"), "GNU General Public License Version 2, June 1991"],
    "GPL-1.0": [_GNU_HEADER.format("General Public License", "1"), "GNU General Public License Version 1, February 1989"],
    "LGPL-3.0": [_GNU_HEADER.format("Lesser General Public License", "3"),
                 "GNU Lesser General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": [_GNU_HEADER.format("Lesser General Public License", "2.1"),
                 "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-2.0": [_GNU_HEADER.format("Library General Public License", "2"),
                 "GNU Library General Public License Version 2, June 1991"],
    "AGPL-3.0": [_GNU_HEADER.format("Affero General Public License", "3"),
                 "GNU Affero General Public License Version 3, 19 November 2007"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0 1. Definitions"],
    "MPL-1.1": ["Mozilla Public License Version 1.1 1. Definitions"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 License",
                  "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                     "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    RESERVED: ["All rights reserved"],
}
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LINE_END = r"\n|[.!?;] "


class Template(NamedTuple):
    license: str
    template: int
    weights: dict[str, float]  # of its words, as a unit vector
    n_words: int
    least_shared: int  # different words that a text must share with it to reach the cosine


def template_vectors(templates: dict[str, list[str]], least_cosine: float) -> tuple[list[Template], dict[str, float], float]:
    """The templates, the weight of each of their words in any text, and that of all other words.

    By the Cauchy-Schwarz inequality the cosine is at most the length of the part of the template that a text
    shares. So it takes as many shared words as the heaviest words of the template need to come to that length,
    and never a single one of several ("mit" is also a German word).
    """
    words = [(name, re.findall(WORD, text.lower())) for name, texts in templates.items() for text in texts]
    seen_in = Counter(word for _, own in words for word in set(own))
    weight = lambda word: 1 + math.log((1 + len(words)) / (1 + seen_in[word]))
    vectors = []
    for number, (name, own) in enumerate(words):
        vector = {word: n * weight(word) for word, n in Counter(own).items()}
        length = math.sqrt(sum(x * x for x in vector.values()))
        unit = {word: x / length for word, x in vector.items()}
        lengths = accumulate(sorted((x * x for x in unit.values()), reverse=True))
        least = max(min(2, len(unit)), 1 + sum(x < least_cosine ** 2 - 1e-9 for x in lengths))
        vectors.append(Template(name, number, unit, len(own), least))
    return vectors, {word: weight(word) for word in seen_in}, weight("")


def anchor_words(templates: list[Template], least_cosine: float) -> list[str]:
    """Words of which every text that reaches the cosine has at least one; long ones, as those are rare in other text."""
    anchors: set[str] = set()
    for template in templates:
        rest = 1.0
        for word, x in sorted(template.weights.items(), key=lambda own: (own[0] not in anchors, -len(own[0]), own[0])):
            if math.sqrt(max(rest, 0)) < least_cosine:
                break
            anchors.add(word)
            rest -= x * x
    return sorted(anchors)


def _notices(texts: DataFrame, templates: list[Template], weights: dict[str, float], unknown: float,
             least_cosine: float) -> DataFrame:
    """For each text and template with a notice: ``at`` and ``cosine`` of the best, and all word positions in notices.

    A notice is a line or sentence, or a run of as many words as the template has, wherever lines end.
    """
    rows = [(t.license, t.template, list(t.weights), {word: x * weights[word] for word, x in t.weights.items()},
             t.n_words, t.least_shared) for t in templates]
    table = F.broadcast(texts.sparkSession.createDataFrame(
        rows, "license string, template int, own array<string>, gains map<string,double>, n_words int, least_shared int"))
    is_end = lambda token: (token == "\n") | F.endswith(token, F.lit(" "))
    positions = lambda items: F.sequence(F.lit(0), F.size(items) - 1)
    # Arrays of one element make Spark split every text once only.
    tokens = texts.select("path", "length", F.explode(F.array(
        F.regexp_extract_all("text", F.lit(f"{WORD}|{LINE_END}"), F.lit(0)))).alias("tokens"))
    ends = F.transform(F.filter(positions("tokens"), lambda i: is_end(F.get("tokens", i))), lambda end, before: end - before)
    split = (tokens.select("path", "length", F.filter("tokens", lambda token: ~is_end(token)).alias("words"), ends.alias("ends"))
             .select("*", F.array_intersect("words", F.array(*map(F.lit, weights))).alias("known")))

    part = lambda at, n: F.struct(at.alias("at"), F.slice("words", at + 1, n).alias("words"))
    shares = lambda words: F.size(F.array_intersect(words, F.col("own"))) >= F.col("least_shared")
    lines = F.zip_with(F.concat(F.array(F.lit(0)), "ends"), F.concat("ends", F.array(F.size("words"))),
                       lambda start, end: F.struct(start.alias("at"), (end - start).alias("n")))
    # Other words lower the cosine, so only a line that says the same over and over could be longer.
    lines = F.filter(lines, lambda line: line["n"].between(F.col("least_shared"), 4 * F.col("n_words")))
    starts = F.filter(positions("words"), lambda at: F.array_contains("own", F.get("words", at))
                      & shares(F.slice("words", at + 1, F.col("n_words"))))
    runs = F.when(F.col("n_words") >= LEAST_RUN, F.transform(starts, lambda at: part(at, F.col("n_words")))).otherwise(F.array())
    parts = F.concat(F.filter(F.transform(lines, lambda line: part(line["at"], line["n"])), lambda p: shares(p["words"])), runs)

    squares = F.create_map(*[F.lit(x) for word, weight in weights.items() for x in (word, weight * weight)])
    total = lambda words, value: F.aggregate(words, F.lit(0.0), lambda so_far, word: so_far + value(word))
    cosine = lambda words: total(words, lambda word: F.coalesce(F.col("gains")[word], F.lit(0.0))) / F.sqrt(total(
        words, lambda word: F.size(F.filter(words, lambda other: other == word)) * F.coalesce(squares[word], F.lit(unknown * unknown))))
    scored = F.transform("parts", lambda p: F.struct(F.round(cosine(p["words"]), 6).alias("cosine"), (-p["at"]).alias("before"),
                                                     p["words"].alias("words")))
    covered = F.array_distinct(F.flatten(F.transform("found", lambda p: F.transform(
        p["words"], lambda word, i: F.struct((i - p["before"]).alias("at"), (F.length(word) + 1).alias("length"))))))
    return (split.join(table, F.size(F.array_intersect("known", "own")) >= F.col("least_shared"))
            .select("path", "length", "license", "template", "gains", F.explode(F.array(parts)).alias("parts"))
            .where(F.size("parts") > 0)
            .select("path", "length", "license", "template", F.explode(F.array(
                F.filter(scored, lambda p: p["cosine"] >= least_cosine))).alias("found"))
            .where(F.size("found") > 0)
            .select("path", "length", "license", "template", F.array_max("found").alias("best"), covered.alias("covered")))


def scan_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text",
                  templates: dict[str, list[str]] | None = None, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """The licence of every file of ``files``, one row for each of its paths.

    Returns ``path, license, cosine, inherited_from``: the best notice in the text (ties: the
    first in the text), or else that of the nearest ancestor directory with a licence file, or nulls. A licence file has
    a usual name, or consists of little but notices; of several in a directory the one with the highest
    cosine counts, then the first by path. Rows that repeat a path count as one file; rows with a null path are left
    out, as nothing can refer to them. Null and empty texts have no notice.
    """
    vectors, weights, unknown = template_vectors(templates or TEMPLATES, least_cosine)
    anchored = reduce(or_, [F.contains("text", F.lit(word)) for word in anchor_words(vectors, least_cosine)])
    named = files.select(F.col(path_column).alias("path"), F.lower(F.col(text_column)).alias("text")).where("path is not null")
    texts = named.where(anchored).withColumn("length", F.length("text"))
    found = _notices(texts, vectors, weights, unknown, least_cosine)
    order = F.struct(F.col("license") != RESERVED, "best.cosine", "best.before", -F.col("template"))
    covered = F.aggregate(F.array_distinct(F.flatten(F.collect_list("covered"))), F.lit(0), lambda n, word: n + word["length"])
    own = found.groupBy("path").agg(F.max_by(F.struct("license", "best.cosine"), order).alias("best"),
                                    (covered / F.max("length")).alias("share")).select("path", "best.*", "share")
    own = stored(own, "notices")

    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    sources = (own.where(F.col("path").rlike(LICENSE_FILE) | (F.col("share") >= MOSTLY))
               .groupBy(directory.alias("directory"))
               .agg(F.min_by(F.struct("license", "cosine", F.col("path").alias("inherited_from")),
                             F.struct(-F.col("cosine"), "path")).alias("source")))
    parts = F.split(directory, "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    paths = named.select("path").distinct()
    above = (paths.join(own, "path", "left_anti").select("path", F.explode(F.array_distinct(ancestors)).alias("directory"))
             .join(sources, "directory").groupBy("path").agg(F.max_by("source", F.length("directory")).alias("source")))
    return (paths.join(own.drop("share"), "path", "left").join(above, "path", "left")
            .select("path", F.coalesce("license", "source.license").alias("license"),
                    F.coalesce("cosine", "source.cosine").alias("cosine"), F.col("source.inherited_from").alias("inherited_from")))
