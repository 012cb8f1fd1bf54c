"""Messages of a feed that repeats, re-sends and delays them.

A message is all rows sharing an id. Its text and sending time come together from the row
received last, even if null there; ties go to the greatest text in binary order, then to the
latest sending time, nulls lowest. All of it can be put together from parts in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COLUMNS = ["id", "text", "sent_at", "first_received_at", "last_received_at", "deliveries"]


def received(texts: DataFrame) -> DataFrame:
    """Each row of the feed as a message that was delivered once."""
    return texts.select(
        "id",
        "text",
        "sent_at",
        F.col("received_at").alias("first_received_at"),
        F.col("received_at").alias("last_received_at"),
        F.lit(1).cast("long").alias("deliveries"),
    )


def latest_messages(messages: DataFrame) -> DataFrame:
    """One row for each id: the latest version, the first and last delivery, and their number.

    An id that makes up much of the feed is reduced by every task before the shuffle.
    """
    merged = messages.groupBy("id").agg(
        F.max(F.struct("last_received_at", "text", "sent_at")).alias("latest"),
        F.min("first_received_at").alias("first_received_at"),
        F.sum("deliveries").alias("deliveries"),
    )
    return merged.select("id", "latest.text", "latest.sent_at", "first_received_at", "latest.last_received_at", "deliveries")
