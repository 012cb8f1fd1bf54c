"""Tables fed by streams: messages, word history and top words, over any order, batches and restarts."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from basketry.plans import streams, text
from basketry.sources import tables
from basketry.streaming import messages, parts, word_counts, word_history

from .conftest import duck_rows, rows_of
from .test_text import brute_normalized

LATEST_MESSAGES = """
    SELECT id, text, sent_at, first_received_at, received_at, deliveries FROM (
        SELECT *, min(received_at) OVER (PARTITION BY id) AS first_received_at, count(*) OVER (PARTITION BY id) AS deliveries,
            row_number() OVER (PARTITION BY id ORDER BY received_at DESC, encode(text) DESC NULLS LAST, sent_at DESC NULLS LAST) AS place
        FROM texts) WHERE place = 1"""


def feed_in_parts(spark, data_dir, folder, files):
    """The feed dealt over many files, late rows first."""
    texts = tables.read_texts(spark, data_dir)
    texts.repartition(files, F.hash("received_at", "text")).write.parquet(folder)
    return word_counts.text_stream(spark, folder, files_per_batch=1)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_messages_are_the_latest(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(streams.stream_text_ingest(spark, data_dir)) == duck_rows(LATEST_MESSAGES, data_dir)


def test_many_batches_are_merged_and_give_the_same(spark, odd_dir, tmp_path):
    stream = feed_in_parts(spark, odd_dir, f"{tmp_path}/feed", 19)
    jobs = {"messages": messages.run_text_ingest, "history": word_history.run_word_history, "top": word_history.run_day_sketches}
    for name, run in jobs.items():
        run(stream, f"{tmp_path}/{name}", f"{tmp_path}/{name}-checkpoint")
        found = parts.complete_parts(spark, f"{tmp_path}/{name}")
        assert {(0, 7), (8, 15), (18, 18)} <= set(found)
        assert parts.fewest(found) == [(0, 7), (8, 15), (16, 16), (17, 17), (18, 18)]
        assert len(parts.superseded(spark, f"{tmp_path}/{name}")) == 16
    assert rows_of(messages.messages(spark, f"{tmp_path}/messages")) == duck_rows(LATEST_MESSAGES, odd_dir)
    assert rows_of(word_history.counts_by_month(spark, f"{tmp_path}/history")) == rows_of(streams.stream_word_count_history(spark, odd_dir))
    check_top_words(tables.read_texts(spark, odd_dir).collect(), word_history.top_words(spark, f"{tmp_path}/top", 20), 20)


def test_parts_cover_each_batch_once():
    assert parts.fewest([(0, 0), (1, 1), (0, 7), (8, 8), (9, 9), (8, 15), (0, 63), (64, 64)]) == [(0, 63), (64, 64)]
    assert parts.fewest([(3, 3), (5, 5)]) == [(3, 3), (5, 5)]
    assert parts.fewest([]) == []


def test_a_thousand_batches_open_few_parts(spark, tmp_path, monkeypatch):
    """Only which parts are merged matters here, so nothing is read or written."""
    written = []
    monkeypatch.setattr(parts, "complete_parts", lambda spark, folder: sorted(written))

    class Rows:
        sparkSession = write = property(lambda self: self)

        def withColumn(self, *_):
            return self

        mode = withColumn

        def parquet(self, path):
            written.append(tuple(map(int, path.rsplit("/", 1)[1].split("-"))))

    monkeypatch.setattr(parts, "_read", lambda *_: Rows())
    for batch_id in range(1000):
        parts.write_part(Rows(), batch_id, "store", lambda rows: rows)
    chosen = parts.fewest(written)
    assert len(chosen) <= 3 * parts.MERGED_AT_ONCE
    assert sorted(b for first, last in chosen for b in range(first, last + 1)) == [*range(1000)]


def by_month(rows):
    months = {}
    for r in rows:
        months.setdefault(r.received_at.date().replace(day=1), []).append(r.text)
    return {month: brute_normalized(months[month]) for month in sorted(months)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_word_history(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    expected, running = {}, Counter()
    texts = tables.read_texts(spark, data_dir).collect()
    for month, counts in by_month(texts).items():
        running.update(counts)
        expected |= {(month, word, n): 1 for word, n in running.items()}
    got = streams.stream_word_count_history(spark, data_dir, f"{tmp_path}/work")
    assert rows_of(got) == Counter(expected)
    last = max(month for month, _, _ in expected)
    assert rows_of(got.where(F.col("month") == F.lit(last)).drop("month")) == rows_of(text.word_count_normalized(spark, data_dir))
    day = date(2023, 6, 15)
    until = brute_normalized([r.text for r in texts if r.received_at.date() <= day])
    assert {r.word: r["count"] for r in word_history.counts_as_of(spark, f"{tmp_path}/work/out", day).collect()} == dict(until)


def check_top_words(texts, found, k):
    top = {}
    for r in found.collect():
        assert r.word not in top.setdefault(r.month, {})
        top[r.month][r.word] = r.est_count
    for month, counts in by_month(texts).items():
        total, got = sum(counts.values()), top.pop(month, {})
        kth = sorted(counts.values(), reverse=True)[k - 1] if len(counts) >= k else 0
        assert len(got) <= k
        assert all(abs(counts[word] - n) <= 0.001 * total and counts[word] >= kth - 0.002 * total for word, n in got.items())
        assert all(word in got for word, n in counts.items() if n >= kth + 0.002 * total)
    assert not top


def test_top_words_of_each_month(spark, medium_dir):
    check_top_words(tables.read_texts(spark, medium_dir).collect(), streams.stream_top_words(spark, medium_dir), 100)
