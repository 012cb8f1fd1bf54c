"""Phrases against a count in plain Python; periods of customers in cases built by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from basketry.operators import history, phrases
from basketry.plans import text

from .test_text import LINE_BREAK, UNICODE_WS, python_texts


def brute_phrases(texts):
    """Counts and lifts of all phrases."""
    counts = Counter()
    for line in (line for t in texts if t for line in LINE_BREAK.split(t)):
        words = [w for token in UNICODE_WS.split(line.lower()) if (w := token.strip(".,!?"))]
        counts.update(zip(words, words[1:]))
    firsts, seconds = Counter(), Counter()
    for (first, second), n in counts.items():
        firsts[first] += n
        seconds[second] += n
    total = sum(counts.values())
    return {p: (n, pytest.approx(n * total / (firsts[p[0]] * seconds[p[1]]))) for p, n in counts.items()}


def as_dict(rows):
    found = rows.collect()
    assert len({(r[0], r[1]) for r in found}) == len(found)
    return {(r.first_word, r.second_word): (r["count"], r.lift) for r in found}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_phrases_of_the_feed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert as_dict(text.text_phrases(spark, data_dir)) == brute_phrases(python_texts(spark, data_dir))


def test_phrases_of_odd_texts(spark):
    texts = ["a a a", "One, two!\nthree", "x ... y", None, "", " ", "alone", "A b c"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = as_dict(phrases.count_phrases(phrases.phrase_pairs(rows)))
    assert {p: n for p, (n, _) in found.items()} == {("a", "a"): 2, ("one", "two"): 1, ("x", "y"): 1, ("b", "c"): 1}
    assert phrases.count_phrases(phrases.phrase_pairs(rows.limit(0))).count() == 0


def test_periods_return_and_repeat(spark):
    def day(n):
        return dt.datetime(2023, 1, n, 12)

    exports = [
        ("u", "Ann", 30, "Ashgrove", day(1)),
        ("u", "Ann", 30, "Ashgrove", day(2)),
        ("u", "Ann", None, "Ashgrove", day(3)),
        ("u", "Ann", None, "Ashgrove", day(4)),
        ("u", "Ann", 30, "Ashgrove", day(5)),
        ("u", "Ann", 30, None, day(5)),
        ("v", None, None, None, day(1)),
        (None, "Nobody", 1, "Ashgrove", day(1)),
    ]
    schema = "user_id string, name string, age int, city string, exported_at timestamp_ntz"
    lines = [("u", "o1", dt.date(2022, 1, 1), 100), ("u", "o2", dt.date(2023, 1, 3), 250), ("u", None, dt.date(2023, 2, 1), None)]
    lines += [("u", "o3", None, 999), ("w", "o4", dt.date(2023, 1, 1), 5)]
    priced = spark.createDataFrame(lines, "user_id string, order_id string, order_date date, amount_cents long")
    rows = history.user_history(spark.createDataFrame(exports * 2, schema), priced).orderBy("user_id", "valid_from").collect()
    assert [tuple(r) for r in rows] == [
        ("u", day(1), day(3), "Ann", 30, "Ashgrove", 1, 1.0),
        ("u", day(3), day(5), "Ann", None, "Ashgrove", 1, 2.5),
        ("u", day(5), None, "Ann", 30, "Ashgrove", 0, 0.0),
        ("v", day(1), None, None, None, None, 0, 0.0),
    ]
