"""Continuous ingest of raw order export files as they land in a folder.

Each new file is read whole (an export file is bounded), split into lines at
``\\n``, parsed and validated like the batch parser. Every micro-batch writes
its lines once, with the ``status`` valid or quarantine, and the checkpoint records
which files were consumed, so a restart neither loses nor doubles a line.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import order_csv
from basketry.streaming import runner


def _path_only(uri: str) -> str:
    return re.sub(r"^file:(//)?", "", uri).rstrip("/")


def raw_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """``(file_path, text)`` per new file under ``folder``; ``file_path`` is relative to it."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(folder)
    # Spark gives paths in URL form, where a blank is %20 and a plus stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.regexp_extract(
        path, re.escape(_path_only(folder)) + "/(.*)$", 1
    )
    return files.select(relative.alias("file_path"), F.col("value").alias("text"))


def checked_file_lines(files: DataFrame) -> DataFrame:
    """Every data line of the files with parsed fields, ``reason`` and ``status``."""
    checked = order_csv.checked_lines(order_csv.lines_of_files(files))
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    return checked.withColumn("status", status)


def run_order_ingest(files: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Consumes every file available now and stores its checked lines per batch."""
    # Merging leaves the lines as they are, in fewer files.
    runner.run_to_end(checked_file_lines(files), output_dir, checkpoint_dir, "append", merge=lambda stored: stored)


def no_lines(spark: SparkSession) -> DataFrame:
    """Checked lines before the first file."""
    return spark.createDataFrame(
        [],
        "file_path string, line_no int, order_id string, user_id string, product_id string, "
        "quantity int, order_date date, line string, reason string, status string",
    )


def ingested(spark: SparkSession, output_dir: str, status: str = "valid") -> DataFrame:
    """Stored lines of one status: ``valid`` parsed rows or ``quarantine`` lines with reasons."""
    stored = runner.stored_batches(spark, output_dir)
    kept = (no_lines(spark) if stored is None else stored).where(F.col("status") == F.lit(status))
    if status == "valid":
        return kept.select(*order_csv.PARSED_COLUMNS)
    return kept.select("file_path", "line_no", "line", "reason")
