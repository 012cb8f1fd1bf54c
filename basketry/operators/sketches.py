"""Approximate statistics in bounded memory.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, well inside a 5% error budget.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).
* Frequent words use Spark's frequent-items sketch (``approx_top_k``), which keeps a
  fixed number of counters and is combined before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000

# The sketch may be off by a few times one over its counters; this leaves a margin.
_COUNTERS_PER_ERROR = 10


def approx_distinct(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: estimated number of distinct non-null values of ``column``, as double."""
    return df.agg(F.approx_count_distinct(column, DISTINCT_RSD).cast("double").alias(alias))


def approx_distinct_by(df: DataFrame, group: str, column: str, alias: str) -> DataFrame:
    """Per ``group``: estimated distinct non-null ``column`` values, as double."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(column, DISTINCT_RSD).cast("double").alias(alias)
    )


def approx_quantiles(
    df: DataFrame, column: str, probabilities: list[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``(percentile, <column>)`` rows: values whose rank lies within ``n / accuracy`` of ``p n``."""
    values = df.agg(
        F.percentile_approx(column, [float(p) for p in probabilities], accuracy).alias("q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q"))
    exploded = values.select(F.explode(pairs).alias("pq"))
    return exploded.select(
        F.col("pq.p").alias("percentile"), F.col("pq.q").cast("double").alias(column)
    )


def frequent_items(words: DataFrame, k: int, max_error: float) -> DataFrame:
    """``(word, est_count)`` for the ``k`` words with the largest estimated counts.

    ``words`` has one row per occurrence in column ``word``. Estimates lie within
    ``max_error * N`` of the exact counts, and every word whose count exceeds the
    k-th largest count by more than ``2 * max_error * N`` is returned.
    """
    counters = max(k, math.ceil(_COUNTERS_PER_ERROR / max_error))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {counters})").alias("top"))
    return top.select(F.inline("top").alias("word", "n")).select("word", F.col("n").cast("double").alias("est_count"))
