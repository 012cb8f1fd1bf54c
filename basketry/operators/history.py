"""Histories of customers: the periods in which their data stayed the same, from repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import cents_to_amount

_DATA = ["name", "age", "city"]


def periods(exports: DataFrame) -> DataFrame:
    """One row per user and period of equal name, age and city, with ``valid_from`` and ``valid_to``.

    Rows without a user are left out. Of several rows of one export, the greatest by city,
    name and age counts. Copies are merged before the shuffle, so a user has one row per
    export in it, however often the export repeats them.
    """
    latest = F.max(F.struct("city", "name", "age")).alias("data")
    seen = exports.where(F.col("user_id").isNotNull()).groupBy("user_id", "exported_at").agg(latest)
    in_order = Window.partitionBy("user_id").orderBy("exported_at")
    changed = seen.withColumns({"_before": F.lag("data").over(in_order), "_first": F.row_number().over(in_order) == 1})
    starts = changed.where(F.col("_first") | ~F.col("data").eqNullSafe(F.col("_before")))
    return starts.select(
        "user_id",
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(in_order).alias("valid_to"),
        *(F.col(f"data.{c}").alias(c) for c in _DATA),
        "_first",
    )


def user_history(exports: DataFrame, priced: DataFrame) -> DataFrame:
    """The periods of every user with the orders and spend that fall into each.

    A day belongs to the last period that began on it or before; days before the first one
    belong to that. Lines without a date are left out. Lines are added up by user and day
    first; then periods and days of a user are read in order, without a range join.
    """
    days = priced.where(F.col("order_date").isNotNull() & F.col("user_id").isNotNull()).groupBy("user_id", "order_date")
    spent = days.agg(F.count("order_id").alias("orders"), F.sum("amount_cents").alias("cents")).withColumnRenamed("order_date", "day")
    # The first period takes all earlier days too, so it has no day and sorts before them.
    began = periods(exports).select(
        "user_id",
        F.when(~F.col("_first"), F.to_date("valid_from")).alias("day"),
        F.struct("valid_from", "valid_to", *_DATA).alias("period"),
    )
    reading = Window.partitionBy("user_id").orderBy(F.col("day").asc_nulls_first(), F.col("period.valid_from").asc_nulls_last())
    placed = began.unionByName(spent, allowMissingColumns=True).withColumn(
        "period", F.last("period", ignorenulls=True).over(reading.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sums = placed.where(F.col("period").isNotNull()).groupBy("user_id", "period").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        cents_to_amount(F.coalesce(F.sum("cents"), F.lit(0))).alias("total_spent"),
    )
    return sums.select("user_id", "period.valid_from", "period.valid_to", *(f"period.{c}" for c in _DATA), "total_orders", "total_spent")
