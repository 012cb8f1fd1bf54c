"""Running streaming aggregations to a per-batch folder sink.

Every micro-batch's output is a part of its own (see ``parts``). Spark replays a batch
whose commit was not recorded in the checkpoint; the replay leaves exactly one copy, so the
sink is exactly-once even though ``foreachBatch`` is at-least-once. An output folder belongs
to one checkpoint.

On a cluster, state lives in the RocksDB state store, which keeps only changed
keys in each checkpoint and spills to local disk instead of holding every key on
the heap. A provider the session already names is kept, and local sessions keep
their default in-memory store, which starts much faster for small state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.streaming import parts

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def state_store_provider(spark: SparkSession) -> str:
    """RocksDB on a cluster unless the session names a provider of its own."""
    current = spark.conf.get(STATE_STORE_KEY, DEFAULT_PROVIDER)
    if current != DEFAULT_PROVIDER or spark.sparkContext.master.startswith("local"):
        return current
    return ROCKSDB_PROVIDER


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Sets a session setting for the duration of the block and restores it afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def batch_writer(
    output_dir: str, reduce: Callable[[DataFrame], DataFrame] | None = None, merge: parts.Merge | None = None
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each batch, after ``reduce``, once; ``merge`` folds older batches together."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parts.write_part(reduce(batch) if reduce else batch, batch_id, output_dir, merge)

    return write


def run_to_end(
    updates: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    output_mode: str = "update",
    reduce: Callable[[DataFrame], DataFrame] | None = None,
    merge: parts.Merge | None = None,
) -> None:
    """Runs a streaming DataFrame over everything available now, then returns.

    ``reduce`` is applied to each micro-batch by itself before it is stored, and ``merge``
    makes the rows of several batches into as few as are needed.
    A later call with the same checkpoint resumes where this one stopped.
    """
    spark = updates.sparkSession
    with session_setting(spark, STATE_STORE_KEY, state_store_provider(spark)):
        query = (
            updates.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(batch_writer(output_dir, reduce, merge))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def stored_batches(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """All stored batches with their ``batch_id``; None before the first batch."""
    return parts.read_parts(spark, output_dir)


def newest_rows(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch, with that ``batch_id``.

    An aggregation rather than a window: a hot key updated in every batch is
    reduced on the map side before the shuffle.
    """
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    newest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("_newest")
    reduced = batches.groupBy(*keys).agg(newest)
    return reduced.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in [*values, "batch_id"]])


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    return newest_rows(batches, keys).drop("batch_id")
