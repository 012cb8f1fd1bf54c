"""Customer profiles kept current from order export files as they arrive.

Each micro-batch checks the lines of its files, stores them all, valid or not, and folds the
valid ones into the stored profiles. That fold commits the batch: the files it lists are those
whose lines the order lines and quarantine tables show. So after a crash between any two
writes the three tables agree, and the batch is run again as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import order_csv, profile_store
from basketry.operators.joins import bounded
from basketry.streaming import order_ingest, parts


def run_live_profiles(
    files: DataFrame, users: DataFrame, products: DataFrame, order_lines: DataFrame, output_dir: str, checkpoint_dir: str
) -> None:
    """Takes in every file of the stream ``files`` that is available now.

    The profiles start as those of ``order_lines``, which only the first call reads.
    """
    spark = files.sparkSession
    store = f"{output_dir}/profiles"
    if not profile_store.exists(spark, store):
        profile_store.initialize(spark, store, users, products, order_lines)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        parts.write_part(batch, batch_id, f"{output_dir}/lines", merge=lambda stored: stored)
        lines = spark.read.parquet(f"{output_dir}/lines/{batch_id}-{batch_id}")
        profile_store.fold(spark, store, users, products, order_csv.valid(lines), files=lines.select("file_path").distinct())

    query = (
        order_ingest.checked_file_lines(files)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(take_in)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _committed_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    stored = parts.read_parts(spark, f"{output_dir}/lines")
    if stored is None:
        return order_ingest.no_lines(spark)
    return stored.join(bounded(profile_store.folded_files(spark, f"{output_dir}/profiles")), "file_path", "left_semi")


def order_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The valid lines of all files taken in."""
    return order_csv.valid(_committed_lines(spark, output_dir))


def quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The invalid lines of all files taken in, with the first check that each fails."""
    return order_csv.quarantine(_committed_lines(spark, output_dir))


def current(spark: SparkSession, output_dir: str) -> DataFrame:
    """The stored profiles."""
    return profile_store.current(spark, f"{output_dir}/profiles")
