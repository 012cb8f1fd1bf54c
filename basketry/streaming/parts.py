"""A table kept as one part for each micro-batch, with old parts merged.

Part ``<first>-<last>`` holds the results of those batches, put together by the caller's
``merge``. Every eighth batch merges the eight before it, every 64th the eight merged parts
before it, and so on. So a read opens some dozens of parts however many batches there were,
and a row is rewritten only a few times in its life.

A part counts once it is complete. Merging adds a part and leaves those it covers in place:
readers either see the merged part or the old ones, and one that has started is not
disturbed. Only batches before the current one are merged, as the current one may be run
again; a batch whose part is complete is not written again. ``superseded`` lists the parts
that new readers no longer open.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts merged into one.
MERGED_AT_ONCE = 8

Merge = Callable[[DataFrame], DataFrame]


def complete_parts(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """First and last batch of every part that was written to its end."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    names = [mark.getPath().getParent().getName() for mark in found or []]
    return sorted(tuple(map(int, name.split("-"))) for name in names)


def fewest(parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """As few of the parts as hold every batch once."""
    chosen, last = [], -1
    for part in sorted(parts, key=lambda p: (p[0], -p[1])):
        if part[0] > last:
            chosen.append(part)
            last = part[1]
    return chosen


def superseded(spark: SparkSession, folder: str) -> list[str]:
    """Folders of parts that are covered by merged ones. Delete them once no older reader is at work."""
    parts = complete_parts(spark, folder)
    return [f"{folder}/{first}-{last}" for first, last in sorted(set(parts) - set(fewest(parts)))]


def _read(spark: SparkSession, folder: str, parts: list[tuple[int, int]]) -> DataFrame:
    return spark.read.parquet(*(f"{folder}/{first}-{last}" for first, last in parts))


def read_parts(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows of all batches, as far as they are merged; None before the first batch."""
    parts = fewest(complete_parts(spark, folder))
    return _read(spark, folder, parts) if parts else None


def write_part(batch: DataFrame, batch_id: int, folder: str, merge: Merge | None = None) -> None:
    """Store a batch, with its number as ``batch_id``, and merge earlier parts when it is their turn."""
    spark = batch.sparkSession
    parts = complete_parts(spark, folder)
    if any(first <= batch_id <= last for first, last in parts):
        # A batch that is run again is computed all the same, as streaming state must be committed.
        batch.write.format("noop").mode("overwrite").save()
    else:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{folder}/{batch_id}-{batch_id}")
    span = MERGED_AT_ONCE
    while merge and batch_id and batch_id % span == 0:
        first, last = batch_id - span, batch_id - 1
        inside = fewest([p for p in parts if first <= p[0] and p[1] <= last])
        if len(inside) > 1:
            merge(_read(spark, folder, inside)).write.mode("overwrite").parquet(f"{folder}/{first}-{last}")
            parts.append((first, last))
        span *= MERGED_AT_ONCE
