import math
import re
from collections import Counter

from orderlens.llm.licenses import TEMPLATES, TERM, _template_terms, scan_licenses

APACHE, MIT = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."


def test_nearest_folder_with_a_licence_file_counts(spark):
    files = {
        "LICENSE": MIT,
        "a/b/COPYING.txt": f"Some words first.\n{APACHE}\n",
        "a/b/c/d.py": "code",
        "a/b/e.py": f"code\nAll rights reserved.\n{'more ' * 50_000}",
        "a/x.py": None,
        "y.py": "",
        "a/b/LICENSES/z.py": "the license of this and that",
    }
    rows = [(p, t, "l", 1) for p, t in [*files.items(), (None, "code"), ("y.py", "")]]
    frame = spark.createDataFrame(rows, "path string, text string, license string, found int")
    found = sorted((r.path or "", r.license, r.found) for r in scan_licenses(frame).collect())
    assert found == sorted([
        ("LICENSE", "MIT", "notice"),
        ("a/b/COPYING.txt", "Apache-2.0", "notice"),
        ("a/b/c/d.py", "Apache-2.0", "folder"),
        ("a/b/e.py", "proprietary", "notice"),
        ("a/x.py", "MIT", "folder"),
        ("y.py", "MIT", "folder"),
        ("y.py", "MIT", "folder"),
        ("a/b/LICENSES/z.py", "Apache-2.0", "folder"),
        ("", None, "none"),
    ])
    assert scan_licenses(frame.where("false")).count() == 0


def test_scores_match_plain_cosines(spark, corpus):
    texts = {str(r.doc_id): r.text for r in corpus.collect()}
    lines = {p: [re.findall(TERM, line.lower()) for line in t.split("\n")] for p, t in texts.items()}
    seen = Counter(term for words in lines.values() for term in set().union(*words))
    n = len(texts)
    square = {term: (math.log((n + 1) / (count + 1)) + 1) ** 2 for term, count in seen.items()}
    unseen = (math.log(n + 1) + 1) ** 2

    def mass(terms):
        return sum(square.get(t, unseen) for t in terms)

    templates = [(name, _template_terms(t), 2 * len(re.findall(TERM, t.lower()))) for name, t in TEMPLATES]
    templates = [(name, own, math.sqrt(mass(own)), longest) for name, own, longest in templates]

    def scores(words):
        for name, own, norm, longest in templates:
            if mass(own & set(words)) < (0.6 * norm) ** 2:
                continue
            yield mass(own & set(words)) / math.sqrt(mass(set(words))) / norm, name
            ends = [i for i, w in enumerate(words) if w in own]
            for i in ends:
                for stretch in (set(words[i : j + 1]) for j in ends if i <= j < i + longest):
                    if (cosine := mass(stretch & own) / math.sqrt(mass(stretch)) / norm) >= 0.8:
                        yield cosine, name

    expected = {}
    for path, words in lines.items():
        best = max((s for line in words for s in scores(line)), default=(0, ""))
        if best[0] >= 0.6:
            expected[path] = best
    files = corpus.selectExpr("cast(doc_id as string) path", "text")
    found = {r.path: r for r in scan_licenses(files).where("found = 'notice'").collect()}
    assert expected and {p: r.license for p, r in found.items()} == {p: name for p, (_, name) in expected.items()}
    assert all(math.isclose(found[p].cosine, cosine) for p, (cosine, _) in expected.items())


def test_a_notice_counts_among_other_words_on_its_line(spark):
    common = "and the is in of"
    lines = {
        "mit": f"{common}. {MIT} in of and for",
        "owner": "Copyright 2020 Foo Inc. All rights reserved.",
        "long": f"{' '.join(f'name{i}' for i in range(300))} {APACHE} {common}",
        "half": f"Members have all rights and duties {common}. Seats must be reserved for them",
    }
    others = spark.range(20_000).selectExpr(
        "concat('f', id) path", f"concat('{common} for be must ', if(id % 9 = 0, 'all have ', ''), if(id % 50 = 0, 'rights', ''), id) text"
    )
    files = others.unionByName(spark.createDataFrame(list(lines.items()), "path string, text string"))
    found = {r.path: (r.license, r.cosine) for r in scan_licenses(files).where("license is not null").collect()}
    assert {p: name for p, (name, _) in found.items()} == {"mit": "MIT", "owner": "proprietary", "long": "Apache-2.0"}
    assert all(cosine > 0.99 for _, cosine in found.values())


def test_relatives_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version {} of the License, or"
    bsd = "Copyright (c) 2020, Foo. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    notices = {
        "Licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "Python 3 module licensed under the GNU General Public License, version 2.": "GPL-2.0",
        gnu.format("", 3): "GPL-3.0",
        gnu.format("Lesser ", 2.1): "LGPL-2.1",
        gnu.format("Affero ", 3).replace("\n", "\n# "): "AGPL-3.0",
        "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": "LGPL-3.0",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-ND 2.5": "CC-BY-ND-2.5",
        "Licensed under CC BY 3.0": "CC-BY-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
        "This code is not released under the MIT License": None,
        "It isn't licensed under the Apache License, Version 2.0. Released under the MIT License": "MIT",
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)": "GPL-2.0-only OR BSD-3-Clause",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that": "ISC",
        "Mozilla Public License Version 1.1": "MPL-1.1",
        bsd: "BSD-2-Clause",
        f"{bsd}\n\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote": "BSD-3-Clause",
    }
    others = spark.range(3000).selectExpr("concat('f', id) path", "concat('and the is in of for be it this to with or any as by must not ', id) text")
    files = others.unionByName(spark.createDataFrame([(str(i), t) for i, t in enumerate(notices)], "path string, text string"))
    found = {r.path: r.license for r in scan_licenses(files).where("path not like 'f%'").collect()}
    assert {t: found[str(i)] for i, t in enumerate(notices)} == notices
