"""Folders of UTF-8 text files, each file one text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, text)``, one row per file under ``folder``, bytes decoded as UTF-8 unchanged."""
    raw = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .text(folder)
    )
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))


def text_table(spark: SparkSession, *texts: str | None) -> DataFrame:
    """``(id, text)`` rows for texts held in the calling program, ids 1, 2, ...

    For small inputs such as a single message; large text belongs in files or a
    table read by Spark.
    """
    return spark.createDataFrame(
        [(i, t) for i, t in enumerate(texts, start=1)], "id long, text string"
    )
