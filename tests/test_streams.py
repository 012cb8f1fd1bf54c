"""Streaming jobs end at the batch answers; the incremental store equals a full recompute."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.operators import order_csv, profile_store, profiles
from basketry.plans import incremental, retail, streams, text
from basketry.sources import tables
from basketry.sources.storage import new_work_dir
from basketry.streaming import word_counts

from .conftest import rows_of


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stream_counts_equal_batch_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(streams.stream_word_count(spark, data_dir)) == rows_of(
        text.word_count_normalized(spark, data_dir)
    )
    assert rows_of(streams.stream_word_count_exact(spark, data_dir)) == rows_of(text.word_count(spark, data_dir))


def test_stream_split_into_many_batches_and_restarted(spark, small_dir):
    work = new_work_dir(spark, "stream-test")
    texts = tables.read_texts(spark, small_dir)
    for part, chunk in enumerate(texts.randomSplit([1.0, 1.0, 1.0], seed=3)):
        chunk.write.mode("overwrite").parquet(f"{work}/source/part={part}")
        feed = word_counts.text_stream(spark, f"{work}/source", "*.parquet", files_per_batch=1)
        word_counts.run_word_count(feed, f"{work}/out", f"{work}/checkpoint")
    assert rows_of(word_counts.final_counts(spark, f"{work}/out")) == rows_of(
        text.word_count_normalized(spark, small_dir)
    )


def test_replayed_batch_leaves_one_copy(spark):
    from basketry.streaming.runner import batch_writer, stored_batches

    work = new_work_dir(spark, "replay-test")
    write = batch_writer(work)
    batch = spark.createDataFrame([("a", 1)], "word string, count long")
    write(batch, 0)
    write(batch, 0)
    assert stored_batches(spark, work).count() == 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_word_changes_laws(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = streams.stream_word_changes(spark, data_dir).collect()
    texts = tables.read_texts(spark, data_dir).collect()
    per_day = Counter()
    from .test_text import brute_normalized

    for t in texts:
        for w, c in brute_normalized([t.text]).items():
            per_day[(t.received_at.date(), w)] += c
    expected, running = {}, Counter()
    for (day, w) in sorted(per_day, key=lambda k: (k[0], k[1])):
        before = running[w]
        running[w] += per_day[(day, w)]
        expected[(day, w)] = (before or None, running[w])
    got = {(r.batch_date, r.word): (r.previous_count, r["count"]) for r in rows}
    assert got == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_incremental_profile_equals_full_recompute(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = incremental.user_profile_incremental(spark, data_dir)
    parsed = order_csv.parse_order_lines(tables.read_order_csv(spark, data_dir)).select(*order_csv.ORDER_FIELDS)
    all_lines = tables.read_order_lines(spark, data_dir).unionByName(parsed)
    expected = profiles.user_profiles(
        tables.read_users(spark, data_dir), tables.read_products(spark, data_dir), all_lines
    )
    assert rows_of(got) == rows_of(expected)


def test_fold_writes_only_touched_users(spark, odd_dir):
    """One new file, then changed, new and removed users rows, then one run instead of many."""
    store = new_work_dir(spark, "store-test")
    users, products = tables.read_users(spark, odd_dir), tables.read_products(spark, odd_dir)
    lines = tables.read_order_lines(spark, odd_dir)
    profile_store.initialize(spark, store, users, products, lines)
    buyer, moved, gone = sorted(r.user_id for r in users.select("user_id").dropna().distinct().limit(3).collect())
    product = products.where("price is not null and product_id is not null").first().product_id
    new = spark.createDataFrame([("new-1", buyer, product, 2, None, "f1.csv")], "order_id string, user_id string, product_id string, quantity int, order_date date, file_path string")

    run = profile_store.fold(spark, store, users, products, new)
    written = spark.read.parquet(f"{store}/profile/run={run}")
    assert {r.user_id for r in written.collect()} == {buyer}
    assert profile_store.fold(spark, store, users, products, new) is None

    city = F.when(F.col("user_id") == moved, F.lit("Elsewhere")).otherwise(F.col("city"))
    later = users.where(~F.col("user_id").eqNullSafe(F.lit(gone))).withColumn("city", city)
    later = later.unionByName(spark.createDataFrame([("just-joined", "New", 30, "Here")], users.schema))
    run = profile_store.fold(spark, store, later, products, new)
    assert {r.user_id for r in spark.read.parquet(f"{store}/touched/run={run}").collect()} == {moved, gone, "just-joined"}
    expected = rows_of(profiles.user_profiles(later, products, lines.unionByName(new.drop("file_path"))))
    assert rows_of(profile_store.current(spark, store)) == expected

    assert len(profile_store.live_runs(spark, store)) == 3
    compacted = profile_store.compact(spark, store)
    assert profile_store.live_runs(spark, store) == [compacted]
    assert rows_of(profile_store.current(spark, store)) == expected
    assert profile_store.fold(spark, store, later, products, new) is None


def test_batch_that_dies_midway_is_replayed_once(spark, small_dir):
    from pyspark.errors import StreamingQueryException

    from basketry.streaming import runner

    work = new_work_dir(spark, "crash-test")
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"
    texts = tables.read_texts(spark, small_dir)
    for part, chunk in enumerate(texts.randomSplit([1.0, 1.0], seed=5)):
        chunk.write.mode("overwrite").parquet(f"{work}/source/part={part}")
    store = runner.batch_writer(out)

    def dies_after_writing(batch, batch_id):
        store(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("simulated loss of the job after the batch was written")

    feed = word_counts.text_stream(spark, f"{work}/source", "*.parquet", files_per_batch=1)
    query = (
        word_counts.running_counts(feed)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(dies_after_writing)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    feed = word_counts.text_stream(spark, f"{work}/source", "*.parquet", files_per_batch=1)
    word_counts.run_word_count(feed, out, checkpoint)
    assert rows_of(word_counts.final_counts(spark, out)) == rows_of(text.word_count_normalized(spark, small_dir))


def test_feeds_in_a_folder_are_read_out_of_order_and_resumed(spark, odd_dir, tmp_path):
    """Files that arrive newest first, some of them after the first call, all count once."""
    texts = spark.read.parquet(f"{odd_dir}/texts.parquet")
    table = f"{tmp_path}/texts.parquet"
    early = F.col("received_at") < "2023-06-01"
    calls = {
        "counts": lambda: streams.stream_word_count(spark, str(tmp_path), work=f"{tmp_path}/counts"),
        "changes": lambda: streams.stream_word_changes(spark, str(tmp_path), work=f"{tmp_path}/changes"),
    }
    for part in (~early, early):
        part_rows = texts.where(part)
        assert part_rows.count()
        part_rows.repartition(2).write.mode("append").parquet(table)
        results = {name: call() for name, call in calls.items()}
    assert rows_of(results["counts"]) == rows_of(text.word_count_normalized(spark, odd_dir))
    assert rows_of(results["changes"]) == rows_of(streams.stream_word_changes(spark, odd_dir))


def test_stored_profile_survives_later_runs(spark, odd_dir):
    store = new_work_dir(spark, "store-again")
    first = rows_of(incremental.user_profile_incremental(spark, odd_dir, store))
    assert rows_of(incremental.user_profile_incremental(spark, odd_dir, store)) == first


def test_damaged_manifest_is_not_taken_for_a_new_store(spark, small_dir, tmp_path):
    (tmp_path / "manifest").mkdir()
    (tmp_path / "manifest" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        incremental.user_profile_incremental(spark, small_dir, str(tmp_path))


def test_profile_and_ingest_jobs_resume(spark, odd_dir, tmp_path):
    for _ in range(2):
        got = streams.stream_user_profile(spark, odd_dir, f"{tmp_path}/profile")
        assert rows_of(got) == rows_of(retail.user_profile(spark, odd_dir))
    (tmp_path / "files").mkdir()
    for n in (1, 2):
        lines = ["order_id,user_id,product_id,quantity,order_date", f"o{n},u1,p1,3,2023-01-0{n}", "not an order"]
        (tmp_path / "files" / f"{n}.csv").write_text("\n".join(lines))
        got = streams.stream_order_csv_ingest(spark, f"{tmp_path}/files", f"{tmp_path}/ingest")
        assert sorted(r.order_id for r in got.collect()) == ["o1", "o2"][:n]
    failed = streams.stream_order_csv_ingest(spark, f"{tmp_path}/files", f"{tmp_path}/ingest", "quarantine")
    assert failed.count() == 2
