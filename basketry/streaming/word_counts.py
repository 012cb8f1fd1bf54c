"""Streaming word counts over the text feed.

* Running counts: one counter per word, never expiring, no window or event time,
  so late rows count like any other. Each micro-batch emits the counters it
  changed (``update`` mode); the final table is the latest value per word.
* Daily change feed: every micro-batch is counted by itself, per UTC day of
  ``received_at`` and word, and the counts are added up when the feed is read. No
  state is kept, so a day may arrive late, in parts or out of order. The previous
  and new running counts are a running sum per word over the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators import words
from basketry.sources import schemas
from basketry.streaming import runner


def text_stream(spark: SparkSession, folder: str, file_glob: str = "*", files_per_batch: int | None = None) -> DataFrame:
    """The text feed as a stream of Parquet files under ``folder`` matching ``file_glob``."""
    reader = spark.readStream.schema(schemas.TEXTS).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def running_counts(texts: DataFrame, normalized: bool = True) -> DataFrame:
    """Streaming ``(word, count)`` with one never-expiring counter per word."""
    return words.word_count(texts.select("text"), normalized=normalized)


def run_word_count(
    texts: DataFrame, output_dir: str, checkpoint_dir: str, normalized: bool = True
) -> None:
    """Consumes everything available in ``texts`` and stores the updated counters per batch."""
    runner.run_to_end(
        running_counts(texts, normalized), output_dir, checkpoint_dir, merge=lambda stored: runner.newest_rows(stored, ["word"])
    )


def final_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest count of every word stored by :func:`run_word_count`."""
    batches = runner.stored_batches(spark, output_dir)
    if batches is None:
        return spark.createDataFrame([], schemas.WORD_COUNTS)
    return runner.latest_per_key(batches, ["word"]).select("word", "count")


def daily_counts(texts: DataFrame) -> DataFrame:
    """``(batch_date, word, n)``: normalized words per UTC day of ``received_at``.

    ``received_at`` is a UTC wall clock without zone, so its date is the UTC day
    whatever the session time zone.
    """
    exploded = texts.select(
        F.to_date("received_at").alias("batch_date"), F.explode(words.tx.split_unicode(F.lower("text"))).alias("token")
    )
    cleaned = exploded.select("batch_date", F.btrim("token", F.lit(words.tx.END_PUNCTUATION)).alias("word"))
    return cleaned.where(F.col("word") != "").groupBy("batch_date", "word").agg(F.count(F.lit(1)).alias("n"))


def run_word_changes(texts: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Consumes everything available in ``texts`` and stores each micro-batch's day counts."""
    runner.run_to_end(texts.select("received_at", "text"), output_dir, checkpoint_dir, "append", daily_counts, _added_up)


def _added_up(stored: DataFrame) -> DataFrame:
    """Day counts of several micro-batches as one row for each day and word."""
    return stored.groupBy("batch_date", "word").agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id"))


def word_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(batch_date, word, previous_count, count)`` from the stored day counts."""
    batches = runner.stored_batches(spark, output_dir)
    if batches is None:
        return spark.createDataFrame(
            [], "batch_date date, word string, previous_count long, count long"
        )
    per_day = _added_up(batches).drop("batch_id")
    so_far = Window.partitionBy("word").orderBy("batch_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_day.withColumn("count", F.sum("n").over(so_far))
    previous = F.when(F.col("count") > F.col("n"), F.col("count") - F.col("n"))
    return running.select("batch_date", "word", previous.cast("long").alias("previous_count"), "count")
