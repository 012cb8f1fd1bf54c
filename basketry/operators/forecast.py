"""The probability that a buyer orders again within some days.

A logistic regression learns from the past: what buyers had done by an earlier day, and
whether they ordered in the days that followed it. It then looks at what they have done by
now. Nothing later than the day of the forecast is used.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.storage import cut_lineage

#: Spans before the day of the forecast in which order lines are counted, as multiples of its length.
_SPANS = (0.34, 1, 2, 4)


def _dated(order_lines: DataFrame) -> DataFrame:
    return order_lines.where("user_id is not null and order_date is not null").select("user_id", "order_date")


def _habits(lines: DataFrame, day: date, days: int) -> DataFrame:
    """What every buyer had done before ``day``: how lately, how long and how often they ordered."""
    before = F.date_diff(F.lit(day), F.col("order_date"))
    past = lines.where(F.col("order_date") < F.lit(day))
    counts = [F.log1p(F.count_if(before <= int(days * span))).alias(f"lines_{i}") for i, span in enumerate(_SPANS)]
    return past.groupBy("user_id").agg(
        F.log1p(F.min(before)).alias("since_last"),
        F.log1p(F.max(before)).alias("since_first"),
        F.log1p(F.count(F.lit(1))).alias("lines"),
        *counts,
    )


def _ordered(lines: DataFrame, day: date, days: int) -> DataFrame:
    """The buyers with a line from ``day`` up to, not including, ``days`` later."""
    after = lines.where((F.col("order_date") >= F.lit(day)) & (F.col("order_date") < F.lit(day + timedelta(days=days))))
    return after.select("user_id").distinct().withColumn("ordered", F.lit(True))


def _outcomes(lines: DataFrame, day: date, days: int) -> DataFrame:
    known = _habits(lines, day, days).join(_ordered(lines, day, days), "user_id", "left")
    return known.withColumn("ordered", F.coalesce("ordered", F.lit(False)))


def repurchase_forecast(order_lines: DataFrame, since: date, days: int = 90) -> DataFrame:
    """``(user_id, probability, ordered)`` for every buyer with a line before ``since``.

    ``probability`` is the forecast that the buyer orders within ``days`` from ``since``, and
    ``ordered`` whether they did. Lines without user or date are left out. Where no line is old
    enough to learn from, every probability is 0.5.
    """
    lines = _dated(order_lines)
    now = _outcomes(lines, since, days)
    past = cut_lineage(_outcomes(lines, since - timedelta(days=days), days).withColumn("label", F.col("ordered").cast("double")))
    if past.isEmpty():
        return now.select("user_id", F.lit(0.5).alias("probability"), "ordered")
    features = [c for c in past.columns if c not in ("user_id", "ordered", "label")]
    steps = [VectorAssembler(inputCols=features, outputCol="features"), LogisticRegression(regParam=0.001, family="binomial")]
    scored = Pipeline(stages=steps).fit(past).transform(now)
    return scored.select("user_id", vector_to_array("probability")[1].alias("probability"), "ordered")
