"""Telling rows apart when their keys may be null or repeated."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered(rows: DataFrame, name: str = "_row") -> DataFrame:
    """``rows`` with a mark each in the column ``name``.

    The mark is the row's place in its file, which every scan finds again, even if executors
    were lost in between and the files are split in another way. Rows that don't come
    straight from files are numbered.
    """
    try:
        place = rows.metadataColumn("_metadata")
        return rows.withColumn(name, F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row")))
    except AnalysisException:
        return rows.withColumn(name, F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("row")))
