"""Appending newly exported order files to a stored order lines table.

A table folder holds:

* ``runs/run_id=<id>/status=valid/`` - the appended order lines of one run, and
  ``runs/run_id=<id>/status=quarantine/`` - its invalid lines with their reason,
  both written in one pass;
* ``ledger/run_id=<id>/`` - the files that run folded in, written last.

The ledger write is the commit: readers only see runs that have a ledger entry,
so a run that dies half way is invisible and its files are picked up again by
the next run. A file listed in the ledger is never ingested twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import order_csv
from basketry.operators.joins import bounded
from basketry.sources.storage import is_missing

_LEDGER = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("run_id", T.StringType())]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(file_path, run_id)`` of every committed ingest run of the table."""
    return _read_or_empty(spark, f"{table_dir}/ledger", _LEDGER)


def ingest_run(spark: SparkSession, raw_lines: DataFrame, table_dir: str) -> str | None:
    """Checks and stores the lines of files not yet in the ledger; returns the run id or None.

    The run first stores the list of files it takes on, then checks the lines of
    exactly those files and finally records the same list in the ledger, so files
    that arrive while a run is working wait for the next run.
    """
    done = bounded(ledger(spark, table_dir).select("file_path").distinct())
    run_id = uuid.uuid4().hex
    taken = f"{table_dir}/taken/run_id={run_id}"
    raw_lines.select("file_path").distinct().join(done, "file_path", "left_anti").write.mode(
        "overwrite"
    ).parquet(taken)
    files = spark.read.parquet(taken)
    if files.limit(1).count() == 0:
        return None
    fresh = raw_lines.join(bounded(files), "file_path", "left_semi")
    checked = order_csv.checked_lines(fresh)
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(
        f"{table_dir}/runs/run_id={run_id}"
    )
    files.write.mode("overwrite").parquet(f"{table_dir}/ledger/run_id={run_id}")
    return run_id


def committed_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Checked lines of all committed runs, with their ``reason`` (null when valid)."""
    runs = ledger(spark, table_dir).select("run_id").distinct()
    schema = T.StructType(
        [
            T.StructField("file_path", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("user_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("line", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField("run_id", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    )
    stored = _read_or_empty(spark, f"{table_dir}/runs", schema)
    return stored.join(bounded(runs), "run_id", "left_semi")


def order_lines_after_ingest(base: DataFrame, spark: SparkSession, table_dir: str) -> DataFrame:
    """The base order lines unchanged plus every valid ingested line."""
    appended = committed_lines(spark, table_dir).where(F.col("status") == F.lit("valid"))
    added = order_csv.valid(appended).select(*order_csv.ORDER_FIELDS)
    return base.select(*order_csv.ORDER_FIELDS).unionByName(added)


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every invalid ingested line with its reason."""
    stored = committed_lines(spark, table_dir).where(F.col("status") == F.lit("quarantine"))
    return order_csv.quarantine(stored)
