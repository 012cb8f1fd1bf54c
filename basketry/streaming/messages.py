"""The text feed landed as a table of messages, each in its latest version.

A micro-batch stores one row for each message that it delivers. Older batches are merged,
which updates the messages delivered again; what is left is put together when the table is
read. No state is kept besides the table, so a row counts however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.messages import latest_messages, received
from basketry.streaming import runner

_SCHEMA = "id long, text string, sent_at timestamp_ntz, first_received_at timestamp_ntz, last_received_at timestamp_ntz, deliveries long"


def _merged(stored: DataFrame) -> DataFrame:
    last = stored.agg(F.max("batch_id")).first()[0]
    return latest_messages(stored).withColumn("batch_id", F.lit(last))


def run_text_ingest(texts: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Consumes everything available in ``texts`` and stores the messages of each batch."""
    rows = texts.select("id", "text", "sent_at", "received_at")
    runner.run_to_end(rows, output_dir, checkpoint_dir, "append", lambda batch: latest_messages(received(batch)), _merged)


def messages(spark: SparkSession, output_dir: str) -> DataFrame:
    """The stored table: one row for each message."""
    stored = runner.stored_batches(spark, output_dir)
    return spark.createDataFrame([], _SCHEMA) if stored is None else latest_messages(stored)
