"""Licences of files in a source tree, from their notices and their folders.

Each line of a file, and each stretch of it that may be a notice, is compared
with licence templates by the cosine of their sparse TF-IDF vectors.  Licences
of one family share most of their notice, so words in and next to the matched
stretch tell them apart: "Lesser", "NC" or the version.  Files without a notice
inherit the licence of the nearest folder above them that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

# Notices by SPDX name. Several wordings of one licence may be listed.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "modify it under the terms of the GNU General Public License as published by"),
    ("GPL-3.0", "GNU General Public License Version 3, 2007"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("proprietary", "All rights reserved"),
]
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
TERM = r"([a-z0-9]+(?:\.[0-9]+)?)"

# A tag that names the licence itself, alone or as an expression of several.
TAG = r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?: (?:AND|OR|WITH) [\w.+-]+)*)"
# A clause saying that a licence does not apply.
DENIED = (
    r"(?i)(?:\b(?:not|never|no longer)|n't)\s+(?:\w+\s+)?"
    r"(?:released|licen[cs]ed|distributed|available|covered|published|provided|offered)\b[^.;]*"
)
# Words of a notice that tell relatives apart, as they stand among its terms.
VERSION = (
    r"\b(?:v|version|licen[cs]e|by|nc|nd|sa|attribution|(?:non)?commercial|(?:share)?alike|(?:no)?deriv(?:ative)?s)"
    r" v?([1-4](?:\.[0-9])?)(?![\w.])"
)
CC_TERMS = (
    r"\b(?:cc|creative commons) (?:by|attribution)"
    r"((?: (?:nc|nd|sa|non|no|share|(?:non)?commercial|(?:share)?alike|(?:no)?deriv(?:ative)?s))*)(?!\w)"
)
# Terms before and after the matched stretch that may hold them.
BEFORE, AFTER = 2, 14


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(1))


def _template_terms(text: str) -> set[str]:
    return set(re.findall(TERM, text.lower()))


def _exact_name(name: Column, near: Column) -> Column:
    """The licence of a template's family that the terms in and around the notice name.

    Without a version next to it, the name has none: "GPL".  Null if only
    the rest of a GNU notice is there, such as its date.
    """
    version = F.regexp_extract(near, VERSION, 1)
    version = F.when(version == "", "").otherwise(F.concat(F.lit("-"), version, F.when(version.contains("."), "").otherwise(".0")))
    gnu = F.when(near.rlike(r"\baffero general public"), "AGPL").when(near.rlike(r"\b(?:lesser|library) general public"), "LGPL")
    terms = F.regexp_extract(near, CC_TERMS, 1)
    marks = [F.when(terms.rlike(words), mark).otherwise("") for words, mark in (("nc|commercial", "-NC"), ("nd|deriv", "-ND"), ("sa|alike", "-SA"))]
    return (
        F.when(name.startswith("GPL-") & ~near.contains("general public"), None)
        .when(name.startswith("GPL-"), F.concat(F.coalesce(gnu, F.lit("GPL")), version))
        .when(name.startswith("CC-") & near.rlike(CC_TERMS), F.concat(F.lit("CC-BY"), *marks, version))
        .when(name.rlike("^(Apache|MPL)-"), F.concat(F.substring_index(name, "-", 1), version))
        .otherwise(name)
    )


def _weighted_words(lines: DataFrame, counts: DataFrame, n_files: int, weight: dict[str, float]) -> DataFrame:
    """The words of each line in order, with their squared weight and where the line had them before.

    lines has path, line (a number) and terms; counts has the number of files
    of each term; weight has the terms whose weight is known already.
    """
    words = lines.select("path", "line", F.posexplode("terms").alias("pos", "term"))
    before = F.lag("pos", 1, -1).over(Window.partitionBy("line", "term").orderBy("pos"))
    # Words of known weight fill most notices. A key that matches nothing spreads them over all tasks.
    key = F.when(F.col("term").isin(list(weight)), F.concat_ws(" ", F.lit(""), "line", "pos")).otherwise(F.col("term"))
    known = F.create_map(*(F.lit(x) for t, w in weight.items() for x in (t, w**2)))[F.col("term")]
    counted = F.pow(F.log(F.lit(n_files + 1) / (F.col("n") + 1)) + 1, 2)
    return (
        words.select("*", before.alias("before"), key.alias("key"))
        .join(counts.select(F.col("term").alias("key"), "n"), "key", "left")
        .select("path", "line", F.struct("pos", "term", "before", F.coalesce(known, counted).alias("square")).alias("word"))
        .groupBy("path", "line")
        .agg(F.array_sort(F.collect_list("word")).alias("words"))
    )


def notice_scores(
    files: DataFrame, templates: list[tuple[str, str]], least_cosine: float, least_stretch: float = 0.8
) -> DataFrame:
    """Best matching licence of each file with a matching line: path, license and cosine.

    Terms are weighted by how few files have them, over all files.  A line
    matches as a whole, or by a stretch between two words of the template, at
    most twice as long as the template.  A stretch needs `least_stretch`, since
    the best of many can hold half a notice by chance ("all rights and").

    Either can only reach `least_cosine` if it has one of the template's
    heaviest terms, so lines without them are left out early.

    Clauses that deny a licence don't count.  A tag with the licence's name
    counts like an exact match.  "All rights reserved" also stands above
    notices that grant a licence, so it decides only in files without one.
    """
    vocabulary = sorted(set().union(*(_template_terms(t) for _, t in templates)))
    terms = files.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    counts = stored(terms.groupBy("term").agg(F.count("*").alias("n")))
    seen = {r.term: r.n for r in counts.where(F.col("term").isin(vocabulary)).collect()}
    n_files = files.count()
    weight = {t: math.log((n_files + 1) / (seen.get(t, 0) + 1)) + 1 for t in vocabulary}

    vectors, heavy = [], set()
    for name, text in templates:
        terms = sorted(_template_terms(text), key=lambda t: (-weight[t], t))
        norm = math.sqrt(sum(weight[t] ** 2 for t in terms))
        vectors.append((name, terms, norm, 2 * len(re.findall(TERM, text.lower()))))
        rest = norm**2
        for t in terms:
            if math.sqrt(max(rest, 0)) < min(least_cosine, least_stretch) * norm:
                break
            heavy.add(t)
            rest -= weight[t] ** 2

    heavy_term = rf"(?i)(?<![a-z0-9])(?:{'|'.join(map(re.escape, sorted(heavy)))})(?![a-z0-9])"
    notice = F.col("text").rlike(heavy_term) | F.col("text").contains("SPDX-License-Identifier:")
    rows = F.split("text", "\n")
    with_next = F.transform(rows, lambda row, i: F.struct(row.alias("text"), F.array_join(F.slice(rows, i + 2, 2), " ").alias("next")))
    lines = files.where(notice).select("path", F.inline(with_next)).where(notice)
    lines = stored(
        lines.select(
            "path",
            F.monotonically_increasing_id().alias("line"),
            _terms(F.regexp_replace("text", DENIED, "")).alias("terms"),
            F.slice(_terms(F.col("next")), 1, AFTER).alias("next"),
            F.regexp_extract("text", TAG, 1).alias("tag"),
        )
    )

    def cosine(words: Column, start: Column, terms: list[str], norm: float) -> Column:
        """Of the different words from position `start` on."""

        def mass(counts: Callable[[Column], Column]) -> Column:
            return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.when(counts(w), w["square"]).otherwise(0.0))

        shared = mass(lambda w: (w["before"] < start) & w["term"].isin(terms))
        return shared / (F.lit(norm) * F.sqrt(mass(lambda w: w["before"] < start)))

    def match(n: int, start: Column, length: Column, whole: bool) -> Column:
        name, terms, norm, _ = vectors[n]
        score = cosine(F.slice("words", start + 1, length), start, terms, norm)
        fields = {"cosine": score, "license": F.lit(name), "start": start, "length": length, "whole": F.lit(whole)}
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    def best_stretch(n: int) -> Column:
        own, longest = F.col(f"own_{n}"), vectors[n][3]

        def from_word(first: Column, i: Column) -> Column:
            near = F.filter(F.slice(own, i + 1, F.lit(longest)), lambda last: last["pos"] < first["pos"] + longest)
            return F.array_max(F.transform(near, lambda last: match(n, first["pos"], last["pos"] - first["pos"] + 1, False)))

        return F.array_max(F.transform(own, from_word))

    words = _weighted_words(lines, counts, n_files, weight)
    own = [F.filter("words", lambda w: w["term"].isin(terms)).alias(f"own_{n}") for n, (_, terms, _, _) in enumerate(vectors)]
    matches = [m for n in range(len(vectors)) for m in (match(n, F.lit(0), F.size("words"), True), best_stretch(n))]
    enough = F.when(F.col("match.whole"), least_cosine).otherwise(max(least_cosine, least_stretch))
    best = (
        words.select("line", "words", *own)
        .select("line", F.explode(F.array(*matches)).alias("match"))
        .where(F.col("match.cosine") >= enough)
        .groupBy("line")
        .agg(F.max("match").alias("best"))
    )

    start = F.greatest(F.col("best.start") - BEFORE, F.lit(0))
    near = F.slice(F.concat("terms", "next"), start + 1, F.col("best.start") + F.col("best.length") + AFTER - start)
    named = lines.join(best, "line").select("path", "best.cosine", _exact_name(F.col("best.license"), F.array_join(near, " ")).alias("license"))
    tagged = lines.where("tag != ''").select("path", F.lit(1.0).alias("cosine"), F.col("tag").alias("license"))
    grants = (F.col("license") != "proprietary").alias("grants")
    return (
        named.unionByName(tagged)
        .where("license is not null")
        .groupBy("path")
        .agg(F.max(F.struct(grants, "cosine", "license")).alias("best"), F.max(F.col("license") == "BSD-3-Clause").alias("third_clause"))
        .select(
            "path",
            # Both BSD licences begin alike; the third clause follows on a later line.
            F.when(F.col("third_clause") & (F.col("best.license") == "BSD-2-Clause"), "BSD-3-Clause").otherwise(F.col("best.license")).alias("license"),
            "best.cosine",
        )
    )


def scan_licenses(
    files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least_cosine: float = 0.6
) -> DataFrame:
    """Licence of every file: its own notice, else that of the nearest folder with a licence file.

    files needs path (with `/` between folders) and text; other columns are
    ignored.  Returns path, license, cosine of the notice that decided, and
    `found`: notice, folder or none.

    Null and empty texts have no notice, and a null path has no folder.
    Rows that repeat a path count as one file with all their lines, and each
    gets a row.  An empty table gives an empty result.
    """
    files = files.select("path", "text")
    notices = notice_scores(files, templates, least_cosine)
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    is_license = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)
    folders = (
        notices.where(is_license)
        .groupBy(folder.alias("folder"))
        .agg(F.max(F.struct("cosine", "license")).alias("above"))
    )
    # Folders of files, each with all folders above it: far fewer rows than files.
    steps = F.split("own_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (
        files.select(folder.alias("own_folder"))
        .distinct()
        .select("own_folder", F.explode(F.array_distinct(above)).alias("folder"))
        .join(folders, "folder")
        .groupBy("own_folder")
        .agg(F.max(F.struct(F.length("folder").alias("depth"), "above")).alias("nearest"))
        .select("own_folder", "nearest.above")
    )
    return (
        files.select("path", folder.alias("own_folder"))
        .join(notices, "path", "left")
        .join(inherited, "own_folder", "left")
        .select(
            "path",
            F.coalesce("license", "above.license").alias("license"),
            F.coalesce("cosine", "above.cosine").alias("cosine"),
            F.when(F.col("license").isNotNull(), "notice").when(F.col("above").isNotNull(), "folder").otherwise("none").alias("found"),
        )
    )
