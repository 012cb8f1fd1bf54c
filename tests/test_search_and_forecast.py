"""The search index of the text feed, and forecasts of repeated purchases."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.operators import search_index
from basketry.operators.forecast import repurchase_forecast
from basketry.plans import retail, text
from basketry.sources import tables
from basketry.streaming.runner import session_setting

from .conftest import rows_of
from .test_text import brute_normalized


def expected_index(texts):
    latest = {}
    for r in texts:
        version = (r.received_at, r.text is not None, (r.text or "").encode(), r.text)
        latest[r.id] = max(latest.get(r.id, version), version)
    words = {key: brute_normalized([version[-1]]) for key, version in latest.items()}
    spread = Counter(word for counts in words.values() for word in counts)
    return Counter(
        (word, key, n, spread[word], round(n * math.log(len(latest) / spread[word]), 9)) for key, counts in words.items() for word, n in counts.items()
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_index_of_the_feed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = expected_index(tables.read_texts(spark, data_dir).collect())
    assert rows_of(text.text_search_index(spark, data_dir)) == expected


def test_looking_up_opens_one_bucket(spark, tmp_path):
    """Files of all other buckets are made unreadable."""
    texts = ["The cat.", "the DOG the", "a bird", "", None, "The end!"]
    messages = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    folder = f"{tmp_path}/index"
    # Small partitions would be put together otherwise.
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        search_index.write_index(search_index.word_index(messages), folder, buckets=16, messages_per_file=1)
    assert search_index.read_index(spark, folder).where("word = 'the'").select(F.input_file_name()).distinct().count() > 1
    (bucket,) = {r[0].split("/")[-2] for r in search_index.look_up(spark, folder, ["the"]).select(F.input_file_name()).collect()}
    for place, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet") and not place.endswith(f"/{bucket}"):
                with open(f"{place}/{name}", "wb") as file:
                    file.write(b"damaged for the test")
    found = search_index.look_up(spark, folder, ["The!"]).collect()
    assert {(r.id, r["count"], r.messages) for r in found} == {(0, 1, 3), (1, 2, 3), (5, 1, 3)}
    assert search_index.search(spark, folder, ["the"], k=1).first().id == 1


def test_forecast_ranks_and_fits(spark, medium_dir):
    rows = retail.repurchase_forecast(spark, medium_dir).collect()
    yes, no = ([r.probability for r in rows if r.ordered == kind] for kind in (True, False))
    better = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert better >= 0.7 * len(yes) * len(no)
    assert abs(sum(r.probability for r in rows) / len(rows) - len(yes) / len(rows)) <= 0.15
    lines = tables.read_order_lines(spark, medium_dir).where("user_id is not null and order_date is not null")
    since, until = dt.date(2023, 7, 1), dt.date(2023, 9, 29)
    known = {r.user_id for r in lines.where(F.col("order_date") < since).select("user_id").distinct().collect()}
    later = {r.user_id for r in lines.where((F.col("order_date") >= since) & (F.col("order_date") < until)).collect()}
    assert {r.user_id: r.ordered for r in rows} == {user: user in later for user in known} and len(rows) == len(known)


def test_forecast_uses_nothing_later(spark, small_dir):
    lines, since = tables.read_order_lines(spark, small_dir), dt.date(2023, 7, 1)
    whole = {r.user_id: r.probability for r in repurchase_forecast(lines, since).collect()}
    past = repurchase_forecast(lines.where(F.col("order_date") < since), since).collect()
    assert not any(r.ordered for r in past)
    assert {r.user_id: round(r.probability, 6) for r in past} == {user: round(p, 6) for user, p in whole.items()}


def test_forecast_of_few_lines(spark):
    schema, since = "user_id string, order_date date", dt.date(2023, 7, 1)
    rows = [("new", dt.date(2023, 6, 1)), (None, dt.date(2023, 1, 1)), ("undated", None), ("later", dt.date(2023, 8, 1))]
    assert [tuple(r) for r in repurchase_forecast(spark.createDataFrame(rows, schema), since).collect()] == [("new", 0.5, False)]
    rows.append(("old", dt.date(2022, 6, 1)))
    found = repurchase_forecast(spark.createDataFrame(rows, schema), since).collect()
    assert {r.user_id for r in found} == {"new", "old"} and all(0 <= r.probability <= 1 for r in found)
    assert repurchase_forecast(spark.createDataFrame([], schema), since).count() == 0
