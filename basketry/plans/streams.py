"""Streaming jobs, run to the end of the available data.

Each job streams a Parquet table of ``data_dir`` (one file, or a folder that new files are
added to) or a folder of order export files, keeps its state and output in the folder ``work``, and
returns the final table read from that output. A later call with the same ``work`` takes
up where the last one stopped. Without ``work`` a call starts afresh in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.storage import is_folder, new_work_dir
from basketry.sources.tables import read_order_lines, read_products, read_users, table_path
from basketry.streaming import live_profiles, messages, order_ingest, profiles, word_counts, word_history


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    table = table_path(data_dir, "texts")
    if is_folder(spark, table):
        return word_counts.text_stream(spark, table)
    return word_counts.text_stream(spark, data_dir, file_glob="texts.parquet")


def stream_word_count(spark: SparkSession, data_dir: str, normalized: bool = True, work: str | None = None) -> DataFrame:
    """Final running counts of normalized words after consuming the whole feed."""
    work = work or new_work_dir(spark, "stream-word-count")
    word_counts.run_word_count(_feed(spark, data_dir), f"{work}/out", f"{work}/checkpoint", normalized)
    return word_counts.final_counts(spark, f"{work}/out")


def stream_word_count_exact(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Final running counts of exact tokens after consuming the whole feed."""
    return stream_word_count(spark, data_dir, normalized=False, work=work)


def stream_word_changes(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Daily change feed of the normalized word counts over the whole feed."""
    work = work or new_work_dir(spark, "stream-word-changes")
    word_counts.run_word_changes(_feed(spark, data_dir), f"{work}/out", f"{work}/checkpoint")
    return word_counts.word_changes(spark, f"{work}/out")


def stream_user_profile(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Customer profiles after consuming all order lines, over the users and products as they are now."""
    work = work or new_work_dir(spark, "stream-user-profile")
    table = table_path(data_dir, "order_lines")
    source = (table, "*") if is_folder(spark, table) else (data_dir, "order_lines.parquet")
    lines = profiles.order_line_stream(spark, *source)
    profiles.run_profile_state(lines, read_products(spark, data_dir), f"{work}/out", f"{work}/checkpoint")
    return profiles.current_profiles(spark, read_users(spark, data_dir), f"{work}/out")


def stream_order_csv_ingest(spark: SparkSession, folder: str, work: str | None = None, status: str = "valid") -> DataFrame:
    """Order lines of all export files in ``folder``; with ``status`` ``quarantine``, the lines that fail a check."""
    work = work or new_work_dir(spark, "stream-order-ingest")
    order_ingest.run_order_ingest(order_ingest.raw_file_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return order_ingest.ingested(spark, f"{work}/out", status)


def stream_text_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Every message of the feed once, in its latest version, with its first and last delivery and their number."""
    work = work or new_work_dir(spark, "stream-text-ingest")
    messages.run_text_ingest(_feed(spark, data_dir), f"{work}/out", f"{work}/checkpoint")
    return messages.messages(spark, f"{work}/out")


def stream_word_count_history(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """How often each word had occurred by the end of each month with texts; see ``word_history`` for other days."""
    work = work or new_work_dir(spark, "stream-word-history")
    word_history.run_word_history(_feed(spark, data_dir), f"{work}/out", f"{work}/checkpoint")
    return word_history.counts_by_month(spark, f"{work}/out")


def stream_top_words(spark: SparkSession, data_dir: str, k: int = 100, work: str | None = None) -> DataFrame:
    """The most frequent words of each month, from a small summary for each day."""
    work = work or new_work_dir(spark, "stream-top-words")
    word_history.run_day_sketches(_feed(spark, data_dir), f"{work}/out", f"{work}/checkpoint")
    return word_history.top_words(spark, f"{work}/out", k)


def live_profiles_from_exports(spark: SparkSession, data_dir: str, source: str, output: str, checkpoint: str) -> DataFrame:
    """Take in the export files that are new in the folder ``source``, and return the current profiles.

    Users, products and the first order lines come from the tables of ``data_dir``. The folders
    ``output`` and ``checkpoint`` belong together. First, five rows of each input are printed.
    """
    users, products, lines = (read(spark, data_dir) for read in (read_users, read_products, read_order_lines))
    exports = spark.read.option("recursiveFileLookup", True).text(source)
    for table in (users, products, lines, exports):
        table.show(5, truncate=False)
    files = order_ingest.raw_file_stream(spark, source)
    live_profiles.run_live_profiles(files, users, products, lines, output, checkpoint)
    return live_profiles.current(spark, output)
