"""Text jobs: DuckDB cross-checks for exact tokens, plain-Python brute force for the rest."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.operators import sketches, words
from basketry.plans import text, text_sql

from .conftest import duck_rows, rows_of

UNICODE_WS = re.compile("[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
ASCII_WS = re.compile("[\t-\r ]+")
LINE_BREAK = re.compile("\r\n|[\n-\r\x1c-\x1e\x85\u2028\u2029]")


def python_texts(spark, folder):
    return [r.text for r in spark.read.parquet(f"{folder}/texts.parquet").select("text").collect()]


def brute_exact(texts):
    return Counter(t for x in texts if x for t in ASCII_WS.split(x) if t)


def brute_normalized(texts):
    out = Counter()
    for x in texts:
        if x:
            for t in UNICODE_WS.split(x):
                w = t.lower().strip(".,!?")
                if w:
                    out[w] += 1
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (text.word_count, text_sql.WORD_COUNT),
        (text.text_tokens, text_sql.TEXT_TOKENS),
        (text.text_lines, text_sql.TEXT_LINES),
    ],
    ids=["word_count", "text_tokens", "text_lines"],
)
def test_exact_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(job(spark, data_dir)) == duck_rows(sql, data_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_normalized_counts_match_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = brute_normalized(python_texts(spark, data_dir))
    got = dict(text.word_count_normalized(spark, data_dir).collect())
    assert got == dict(expected)
    assert dict(text.word_count_custom_normalizer(spark, data_dir).collect()) == dict(expected)
    assert dict(text.word_count_custom_tokenizer(spark, data_dir).collect()) == dict(expected)


def test_exact_counts_match_python(spark, odd_dir):
    expected = brute_exact(python_texts(spark, odd_dir))
    assert dict(text.word_count(spark, odd_dir).collect()) == dict(expected)


def test_text_lines_match_python(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/texts.parquet").select("id", "text").collect()
    expected = Counter()
    for r in rows:
        if r.text:
            for i, line in enumerate(LINE_BREAK.split(r.text), start=1):
                if UNICODE_WS.sub("", line):
                    expected[(r.id, i, line)] += 1
    assert rows_of(text.text_lines(spark, odd_dir)) == expected


def _df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, text string")


WORD_CASES = [
    (False, [""], {}),
    (False, ["tea or coffee or tea"], {"tea": 2, "or": 2, "coffee": 1}),
    (False, ["Rain? rain, RAIN"], {"Rain?": 1, "rain,": 1, "RAIN": 1}),
    (False, ["  left    right left "], {"left": 2, "right": 1}),
    (False, [None], {}),
    (False, [" \ta\u000bb\n"], {"a": 1, "b": 1}),
    (False, ["a\u00a0b"], {"a\u00a0b": 1}),
    (True, [""], {}),
    (True, ["tea or coffee or tea"], {"tea": 2, "or": 2, "coffee": 1}),
    (True, ["Rain? rain, RAIN !Sun."], {"rain": 3, "sun": 1}),
    (True, ["left   right\n\tleft\r\n up"], {"left": 2, "right": 1, "up": 1}),
    (True, ["a\u00a0b\u001fa\u3000B"], {"a": 2, "b": 2}),
    (True, ["... ?!\n \n"], {}),
    (True, ["?!U.S.A., (Hi) it's;"], {"u.s.a": 1, "(hi)": 1, "it's;": 1}),
    (True, ["\u039f\u0394\u039f\u03a3 \u0130"], {"\u03bf\u03b4\u03bf\u03c2": 1, "i\u0307": 1}),
    (True, ["STRASSE stra\u00dfe"], {"strasse": 1, "stra\u00dfe": 1}),
]


@pytest.mark.parametrize("normalized,values,expected", WORD_CASES)
def test_word_cases(spark, normalized, values, expected):
    got = dict(words.word_count(_df(spark, values), normalized=normalized).collect())
    assert got == expected
    if normalized:
        custom = words.word_count_with_normalizer(_df(spark, values), words.default_normalizer)
        assert dict(custom.collect()) == expected


def test_identity_normalizer_counts_raw_tokens(spark):
    df = _df(spark, ["A a\u3000A."])
    got = dict(words.word_count_with_normalizer(df, lambda t: t).collect())
    assert got == {"A": 1, "a": 1, "A.": 1}


def test_tokens_positions(spark):
    df = _df(spark, ["  x y\t\tz ", "", None, "solo"])
    got = sorted((r.id, r.position, r.token) for r in words.text_tokens(df).collect())
    assert got == [(0, 1, "x"), (0, 2, "y"), (0, 3, "z"), (3, 1, "solo")]


def test_lines_keep_positions_and_skip_blanks(spark):
    df = _df(spark, ["\n a\r\nb\u2028 \u3000\rc\n", "   ", ""])
    got = sorted((r.id, r.line_no, r.line) for r in words.text_lines(df).collect())
    assert got == [(0, 2, " a"), (0, 3, "b"), (0, 5, "c")]


def test_top_words_order_and_ties(spark, small_dir):
    counts = brute_normalized(python_texts(spark, small_dir))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-16-be")))
    got = [(r.rank, r.word, r["count"]) for r in text.top_words(spark, small_dir, k=25).collect()]
    assert [g[2] for g in got] == [c for _, c in ranked[:25]]
    assert [g[0] for g in got] == list(range(1, 26))


def test_approx_top_words_meets_bounds(spark, medium_dir):
    counts = brute_normalized(python_texts(spark, medium_dir))
    n = sum(counts.values())
    k = 100
    ck = sorted(counts.values(), reverse=True)[k - 1]
    got = {r.word: r.est_count for r in text.approx_top_words(spark, medium_dir, k=k).collect()}
    assert len(got) <= k
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.001 * n
        assert counts[word] >= ck - 0.002 * n
    for word, c in counts.items():
        if c >= ck + 0.002 * n:
            assert word in got


def test_frequent_items_with_tiny_capacity_stays_within_error(spark):
    # A skewed stream: one word takes a third of all occurrences.
    values = ["hot"] * 3000 + [f"w{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "word string").repartition(5)
    got = {r.word: r.est_count for r in sketches.frequent_items(df, k=3, max_error=0.01).collect()}
    assert abs(got["hot"] - 3000) <= 0.01 * len(values)


def test_approx_distinct_words_within_five_percent(spark, medium_dir):
    exact = len(brute_normalized(python_texts(spark, medium_dir)))
    est = text.approx_distinct_words(spark, medium_dir).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_custom_tokenizer_is_used(spark):
    df = _df(spark, ["a-b-a", None])
    got = dict(words.word_count_with_tokenizer(df, lambda t: t.split("-")).collect())
    assert got == {"a": 2, "b": 1}


def test_spread_keeps_rows(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/texts.parquet")
    from basketry.sources.tables import spread

    assert spread(df).count() == df.count()
    assert F is not None


def test_text_table_feeds_word_counts(spark):
    from basketry.sources.text_files import text_table

    df = text_table(spark, "Snow, snow! SNOW Ice.", None)
    assert [r.id for r in df.collect()] == [1, 2]
    assert dict(words.word_count(df, normalized=True).collect()) == {"snow": 3, "ice": 1}


def test_tokens_may_be_yielded_one_by_one(spark):
    """A text with more tokens than are handed on at once, between short ones and one without tokens."""

    def letters(text):
        if text == "none":
            return None
        return (letter for letter in text)

    df = spark.createDataFrame([("ab",), ("c" * 25_000,), ("none",), (None,), ("",), ("bA.",)], "text string").coalesce(1)
    assert dict(words.word_count_with_tokenizer(df, letters).collect()) == {"a": 2, "b": 2, "c": 25_000}
