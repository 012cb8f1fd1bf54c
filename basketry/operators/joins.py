"""Join helpers that broadcast a side only after its size has been checked.

A broadcast copies one side to every executor. That is only safe when the side
is known to be small, so the check measures it first - one aggregation giving the
row count and the UTF-8 bytes of its string columns - and otherwise leaves the
strategy to the planner, which shuffles both sides and lets adaptive execution
split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated side that is broadcast, in bytes.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Bytes counted per value for every column besides the string payload.
_FIXED_BYTES_PER_VALUE = 8


def estimated_bytes(df: DataFrame) -> int:
    """Rows times columns times a fixed width, plus the UTF-8 bytes of all strings (runs a job)."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    measures = [F.count(F.lit(1)).alias("_rows")] + [
        F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"_b{i}") for i, c in enumerate(strings)
    ]
    row = df.agg(*measures).first()
    payload = sum(row[f"_b{i}"] for i in range(len(strings)))
    return row["_rows"] * _FIXED_BYTES_PER_VALUE * max(len(df.columns), 1) + payload


def bounded(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is at most ``max_bytes``."""
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
