"""Licences found in texts against a comparison of every run of words with every template."""

import re

import pytest

from basketry.llm.licenses import FULL_TEXTS, NOTICES, find_licenses


def words_of(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).split()


def pairs_of(words):
    return list(zip(words, words[1:]))


def licenses_of(text, templates):
    """Names of the licences that any run of a text is like, the best run of each place."""
    words = words_of(text)
    pairs, found = pairs_of(words), set()
    for order, (name, template) in enumerate(sorted(templates)):
        known = pairs_of(words_of(template))
        for start in (i for i, pair in enumerate(pairs) if pair in set(known)):
            run = pairs[start : start + len(known)]
            while run[-1] not in known:
                run.pop()
            common, both = len(set(run) & set(known)), len(set(run)) + len(set(known))
            if 2 * common / both >= 0.8:
                passage = f" {' '.join(words[start : start + len(run) + 1])} "
                found.add((2 * common - 0.8 * both, 2 * common / both, -order, name, passage))
    return {a[3] for a in found if not any(b > a and (a[4] in b[4] or b[4] in a[4]) for b in found)}


def names(rows):
    return [{x.license for x in r.licenses} for r in rows]


def test_every_document(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: {x.license for x in r.licenses} for r in find_licenses(docs, ["doc_id"]).collect()}
    assert found == {key: licenses_of(text, NOTICES) for key, text in texts.items()}
    assert len(set().union(*found.values())) > 2


#: Made up for the test: notices inside lines, wrapped, altered, side by side, and none.
NOTICED = [
    ("Words before.\n\nThis work is licensed under the\nGNU General Public License, Version 2\n\nWords after.", {"GPL-2.0"}),
    ("released UNDER the mit license", {"MIT"}),
    ("The parser is small and fast. Released under the MIT License. It has no dependencies.", {"MIT"}),
    ("Released under the MIT License. Released under the BSD 3-Clause License.", {"MIT", "BSD-3-Clause"}),
    ("# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.", {"Apache-2.0"}),
    ("// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.", {"BSD-3-Clause"}),
    ("This tool is licensed under the GNU Lesser General Public License, version 3, or later.", {"LGPL-3.0"}),
    ("The license was released under pressure.", set()),
    ("A permission to use the software is in the hands of the copyright holder.", set()),
]


def test_notices_anywhere(spark):
    rows = find_licenses(spark.createDataFrame([(t,) for t, _ in NOTICED], "text string").coalesce(1)).collect()
    assert names(rows) == [expected for _, expected in NOTICED]
    assert names(rows) == [licenses_of(text, NOTICES) for text, _ in NOTICED]


@pytest.mark.parametrize("name,text", FULL_TEXTS, ids=[name for name, _ in FULL_TEXTS])
def test_full_texts(spark, name, text):
    words = text.split()
    texts = [
        text,
        f"Copyright (c) 2020 A. Writer\n\n{text}\nint main() {{ return 0; }}\n" * 2,
        " ".join(w for i, w in enumerate(words) if i % 40),
        " ".join(words[: len(words) // 3]),
    ]
    whole, twice, altered, part = find_licenses(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)).collect()
    assert names([whole, twice, altered]) == [{name}] * 3
    assert [x.likeness for x in whole.licenses] == [1.0]
    assert all(len(x.passage.split()) < 30 for x in part.licenses)


def test_odd_texts(spark, odd_docs, no_docs):
    found = find_licenses(odd_docs)
    assert found.columns == [*odd_docs.columns, "licenses"]
    rows = found.collect()
    assert len(rows) == odd_docs.count() and all(r.licenses == [] for r in rows)
    assert find_licenses(no_docs).count() == 0
