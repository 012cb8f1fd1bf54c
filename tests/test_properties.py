"""Property tests: generated CSV lines, money in cents, and independence from partitioning."""

from __future__ import annotations

import csv as pycsv
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.functions.csv_fields import split_fields, unquote
from basketry.functions.money import amount_cents
from basketry.plans import retail, text

from .conftest import rows_of

PLAIN = st.text(alphabet="abc XY1-,é", max_size=6)
QUOTED = st.text(alphabet='ab ,"é', max_size=6).map(lambda v: '"' + v.replace('"', '""') + '"')
# Empty lines are skipped before splitting, so they are not generated.
LINES = st.lists(st.one_of(PLAIN, QUOTED), min_size=1, max_size=7).map(",".join).filter(bool)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINES, min_size=30, max_size=60))
def test_field_split_matches_python_csv(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    split = df.select("i", F.transform(split_fields("line"), lambda f: unquote(f)).alias("fields"))
    got = {r.i: list(r.fields) for r in split.collect()}
    for i, line in enumerate(lines):
        assert got[i] == next(pycsv.reader([line])), line


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.integers(-500, 500), st.integers(0, 50_000)), min_size=20, max_size=40
    )
)
def test_amount_cents_is_exact(spark, pairs):
    import numpy as np

    rows = [(q, float(np.float32(c / 100))) for q, c in pairs]
    df = spark.createDataFrame(rows, "quantity int, price float")
    got = [r.a for r in df.select(amount_cents("quantity", "price").alias("a")).collect()]
    for (q, c), a in zip(pairs, got):
        stored = Decimal(repr(float(np.float32(c / 100))))
        cents = int((stored * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        assert a == q * cents == q * c


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = (rows_of(retail.user_profile(spark, odd_dir)), rows_of(text.word_count_normalized(spark, odd_dir)))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = (rows_of(retail.user_profile(spark, odd_dir)), rows_of(text.word_count_normalized(spark, odd_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_shares_sum_to_one_and_counts_sum_to_tokens(spark, odd_dir):
    shares = retail.user_category_share(spark, odd_dir)
    sums = shares.groupBy("user_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    assert all(0 < r.share <= 1 for r in shares.collect())
    tokens = text.text_tokens(spark, odd_dir).count()
    assert text.word_count(spark, odd_dir).agg(F.sum("count")).first()[0] == tokens
    assert Counter(r.token for r in text.text_tokens(spark, odd_dir).collect()) == Counter(
        dict(text.word_count(spark, odd_dir).collect())
    )


# Letters of the scripts in the text feed, the separators and the trimmed punctuation.
TEXT_CHARS = (
    "abcXYZ\u00e9\u00c9\u00df\u1e9e\u00e7\u00d1"
    "\u0391\u0392\u03a3\u03c3\u03c2\u03bf\u039f\u0394"
    "\u0130\u0131iI\ufb01\ufb02\u4e2d\u6587\u3042"
    ".,!?'()-"
    "\t\n\x0b\x0c\r \x1c\x1f\x85\xa0\u1680\u2000\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=TEXT_CHARS, max_size=40), min_size=20, max_size=40))
def test_normalized_words_match_python(spark, texts):
    from basketry.operators import words

    from .test_text import brute_exact, brute_normalized

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    assert dict(words.word_count(df, normalized=True).collect()) == dict(brute_normalized(texts))
    assert dict(words.word_count(df).collect()) == dict(brute_exact(texts))
