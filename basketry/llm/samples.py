"""Bounded, repeatable samples of labelled rows for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 40


def sample_per_label(rows: DataFrame, label: str, size: int, by: Sequence[str]) -> DataFrame:
    """About ``size`` rows of every value of ``label``, or all if it has fewer.

    A row is chosen by the hash of the columns ``by``, so a lost task chooses the same rows
    again. The labels themselves must be few: one count for each reaches the driver.
    """
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    shares = [(r[label], min(_PARTS, size * _PARTS // r["count"])) for r in counts]
    shares = rows.sparkSession.createDataFrame(shares, f"_label {rows.schema[label].dataType.simpleString()}, _share long")
    joined = rows.join(F.broadcast(shares), F.col(label) == F.col("_label"))
    return joined.filter(F.pmod(F.xxhash64(*by), F.lit(_PARTS)) < F.col("_share")).drop("_label", "_share")


def sample_rows(rows: DataFrame, size: int, by: Sequence[str]) -> DataFrame:
    """About ``size`` of the rows, or all if there are fewer, chosen as in ``sample_per_label``."""
    share = min(_PARTS, size * _PARTS // max(1, rows.count()))
    return rows.filter(F.pmod(F.xxhash64(*by), F.lit(_PARTS)) < share)
