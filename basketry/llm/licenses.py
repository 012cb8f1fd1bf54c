"""Find licence texts and notices inside documents by their likeness to templates.

Runs of words are compared with the templates by the Dice coefficient of their word pairs:
twice the common pairs over all pairs. A run that is alike enough must hold most pairs of
its template, and so some of any half of them. Therefore only the rarer half is looked for;
where one of these pairs stands, the run starts that would have it in the template's place.
A template is left out for texts that hold fewer of its rarer pairs than a run needs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

#: Whole licences, one file each, named by SPDX identifier.
FULL_TEXTS = tuple((path.stem, path.read_text()) for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")))

TEMPLATES = NOTICES + FULL_TEXTS

LEAST_LIKENESS = 0.8

#: Words that make a pair common. They only decide which pairs are looked for first.
COMMON_WORDS = frozenset("a and any are as be by for from in is it may not of on or that the this to under use with you your".split())


def _template(order: int, name: str, text: str, least: float) -> Column | None:
    """A template as a literal struct, or None if it has no pair of words."""
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    if not pairs:
        return None
    times = Counter(pairs)
    # With m pairs, a run of likeness L holds at least m L / (2 - L) of them.
    spare = len(times) - math.ceil(len(times) * least / (2 - least) - 1e-9)
    rarity = sorted(times, key=lambda p: (times[p] > 1, sum(w in COMMON_WORDS for w in p.split()), -len(p), p))
    rare = rarity[: max(spare + 1, len(times) // 2)]
    return F.struct(
        F.lit(name).alias("license"),
        F.lit(order).alias("order"),
        F.lit(len(pairs)).alias("length"),
        F.lit(sorted(times)).alias("pairs"),
        F.lit(rare).alias("rare"),
        F.lit([pairs.index(p) for p in rare]).alias("places"),
        F.lit(len(rare) - spare).alias("needed"),
    )


def _runs(words: Column, pairs: Column, hits: Column, template: Column, least: float) -> Column:
    """The runs of a text that may be like a template, with their likeness."""

    def start(hit: Column) -> Column:
        place = F.element_at(template["places"], F.array_position(template["rare"], hit["pair"]).cast("int"))
        return F.greatest(hit["at"] - place, F.lit(0))

    own = F.filter(hits, lambda hit: F.array_contains(template["rare"], hit["pair"]))
    starts = F.array_distinct(F.transform(own, start))

    # Each step is an array of its own, so that nothing is worked out twice.
    windows = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice(pairs, s + 1, template["length"]).alias("pairs")))
    shared = F.transform(
        windows,
        lambda w: F.struct(
            w["start"].alias("start"),
            w["pairs"].alias("pairs"),
            F.array_intersect(w["pairs"], template["pairs"]).alias("common"),
            F.array_intersect(F.reverse(w["pairs"]), template["pairs"])[0].alias("last"),
        ),
    )
    # A run begins and ends with a pair of the template.
    ends = F.transform(
        shared,
        lambda w: F.struct(
            w["start"].alias("start"),
            w["pairs"].alias("pairs"),
            F.size(w["common"]).alias("common"),
            F.array_position(w["pairs"], w["common"][0]).cast("int").alias("first"),
            (F.size(w["pairs"]) + 1 - F.array_position(F.reverse(w["pairs"]), w["last"])).cast("int").alias("last"),
        ),
    )

    def run(w: Column) -> Column:
        length = w["last"] - w["first"] + 1
        n = F.size(F.array_distinct(F.slice(w["pairs"], w["first"], length)))
        both = n + F.size(template["pairs"])
        return F.struct(
            (2 * w["common"] - least * both).alias("weight"),
            (2 * w["common"] / both).alias("likeness"),
            (-template["order"]).alias("order"),
            template["license"].alias("license"),
            F.array_join(F.slice(words, w["start"] + w["first"], length + 1), " ").alias("passage"),
        )

    return F.transform(ends, run)


def find_licenses(
    docs: DataFrame,
    keep: list[str] | None = None,
    text: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least: float = LEAST_LIKENESS,
) -> DataFrame:
    """Add ``licenses``: an array of ``license``, ``likeness`` and ``passage``, empty if there are none.

    Texts are lower-cased and compared without punctuation and line breaks. A passage is as
    long as its template at most, wherever it stands, and has a likeness of ``least`` or more.
    Where one passage holds another, that with more common pairs beyond the least stays; of
    equal ones the first by name. Repeated passages count once. Null and empty texts, and
    texts of one word, have no licence. One task holds the words of a text.
    """
    names = sorted(templates)
    known = [t for order, (name, template) in enumerate(names) if (t := _template(order, name, template, least)) is not None]
    kept = [c for c in (docs.columns if keep is None else keep) if c != "licenses"]
    columns = [F.col(f"`{c}`") for c in kept]

    plain = F.regexp_replace(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    rows = docs.select(*columns, F.filter(F.split(plain, " "), lambda w: w != "").alias("_words"))
    after = F.slice("_words", 2, F.size("_words"))
    pairs = F.zip_with(F.slice("_words", 1, F.size(after)), after, lambda a, b: F.concat_ws(" ", a, b))
    rows = rows.select(*columns, "_words", pairs.alias("_pairs"))
    templates_ = F.array(*known)
    rare = F.array_distinct(F.flatten(F.transform(templates_, lambda t: t["rare"])))
    rows = rows.select(*columns, "_words", "_pairs", F.array_intersect("_pairs", rare).alias("_rare"))
    placed = F.transform("_pairs", lambda pair, at: F.struct(pair.alias("pair"), at.alias("at")))
    hits = F.when(F.size("_rare") > 0, F.filter(placed, lambda hit: F.array_contains("_rare", hit["pair"])))
    rows = rows.select(*columns, "_words", "_pairs", "_rare", hits.alias("_hits"))

    likely = F.filter(templates_, lambda t: F.size(F.array_intersect(t["rare"], F.col("_rare"))) >= t["needed"])
    runs = F.flatten(F.transform(likely, lambda t: _runs(F.col("_words"), F.col("_pairs"), F.col("_hits"), t, least)))
    alike = F.array_distinct(F.filter(runs, lambda r: r["likeness"] >= least))
    rows = rows.select(*columns, F.when(F.size("_rare") > 0, alike).otherwise(F.slice(alike, 1, 0)).alias("_found"))

    def holds(long: Column, short: Column) -> Column:
        return F.contains(F.concat(F.lit(" "), long["passage"], F.lit(" ")), F.concat(F.lit(" "), short["passage"], F.lit(" ")))

    best = F.filter("_found", lambda run: ~F.exists("_found", lambda other: (other > run) & (holds(other, run) | holds(run, other))))
    named = F.transform(best, lambda r: F.struct(r["license"].alias("license"), r["likeness"].alias("likeness"), r["passage"].alias("passage")))
    return rows.select(*columns, named.alias("licenses"))
