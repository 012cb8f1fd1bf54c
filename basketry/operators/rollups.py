"""Rollups of priced lines and profiles: categories, months, cities and top spenders.

Money is summed in whole cents and turned into a double once, so rollups do not
depend on summation order. Distinct buyer counts are exact: Spark plans them as a
two-level aggregation, first de-duplicating ``(group, user_id)`` with map-side
combining, so a hot buyer or category costs no single task more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import cents_to_amount
from basketry.operators.joins import bounded
from basketry.sources.storage import cut_lineage


def _revenue(cents_sum) -> F.Column:
    return cents_to_amount(F.coalesce(cents_sum, F.lit(0).cast("long")))


def category_revenue(priced: DataFrame) -> DataFrame:
    """Per category as stored: priced lines, units, revenue and distinct buyers."""
    return priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0).cast("long")).alias("units"),
        _revenue(F.sum("amount_cents")).alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
    )


def monthly_revenue(priced: DataFrame) -> DataFrame:
    """Per calendar month of ``order_date`` (first day of the month): lines, revenue, distinct buyers."""
    dated = priced.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _revenue(F.sum("amount_cents")).alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
    )


def city_profile_summary(groups: DataFrame) -> DataFrame:
    """Per city as stored: profile rows, buyers, summed orders and spend, spend per buyer.

    ``groups`` are profile rows with ``spend_cents`` and ``copies`` (see
    ``profile_groups``); every sum is weighted by the copies.
    """
    copies = F.col("copies")
    summary = groups.groupBy("city").agg(
        F.sum(copies).alias("users"),
        F.sum(F.when(F.col("last_order_date").isNotNull(), copies).otherwise(F.lit(0))).alias("buyers"),
        F.sum(F.col("total_orders") * copies).alias("total_orders"),
        _revenue(F.sum(F.col("spend_cents") * copies)).alias("total_spent"),
    )
    return summary.withColumn(
        "spend_per_buyer",
        F.when(F.col("buyers") > 0, F.col("total_spent") / F.col("buyers")),
    )


def favorite_category_distribution(groups: DataFrame) -> DataFrame:
    """Profile rows per favorite category (null one row) and their share of all profiles."""
    counts = groups.groupBy("favorite_category").agg(F.sum("copies").alias("users"))
    # One row per distinct favorite, so the global frame holds only a handful of rows.
    everyone = Window.partitionBy()
    return counts.withColumn("share", F.col("users") / F.sum("users").over(everyone))


def top_spenders(groups: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` profiles with the highest spend (then ``user_id`` ascending, nulls last), ranked.

    Copies of one users row are separate profiles; at most ``k`` of them can rank.
    """
    order = [F.col("total_spent").desc(), F.col("user_id").asc_nulls_last()]
    top = groups.select(
        "user_id", "total_orders", "total_spent", F.least(F.col("copies"), F.lit(k)).alias("copies")
    ).orderBy(*order).limit(k)
    repeated = top.select("*", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))).alias("_copy"))
    # ``limit`` after ``orderBy`` plans as a top-k; the numbering sees at most k * k rows.
    ranked = repeated.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= F.lit(k)).select("rank", "user_id", "total_orders", "total_spent")


def category_monthly_revenue(priced: DataFrame) -> DataFrame:
    """Per category as stored and calendar month of ``order_date``: lines, units, revenue, buyers."""
    dated = priced.where(F.col("order_date").isNotNull())
    return dated.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0).cast("long")).alias("units"),
        _revenue(F.sum("amount_cents")).alias("revenue"),
        F.count_distinct("user_id").alias("buyers"),
    )


def cohort_retention(priced: DataFrame) -> DataFrame:
    """Buyers by the month of their first line: how many buy in each later month, and their spend.

    Lines without buyer or date are left out. Lines are summed per buyer and month before
    anything else, so a hot buyer becomes one row a month.
    """
    dated = priced.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    active = dated.groupBy("user_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("amount_cents").alias("cents"))
    first = F.min("month").over(Window.partitionBy("user_id"))
    months = active.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("buyers"), _revenue(F.sum("cents")).alias("revenue")
    )
    founders = F.max(F.when(F.col("month") == F.col("cohort"), F.col("buyers"))).over(Window.partitionBy("cohort"))
    return months.select("cohort", "month", founders.alias("cohort_size"), "buyers", "revenue")


def products_bought_together(lines: DataFrame, part: int = 200) -> DataFrame:
    """Pairs of products that share an order, with their lift: how much likelier than by chance.

    A product counts once per order. Lines without order or product are left out. The lines
    are shuffled once, into a sorted list of products for each order. Orders of more than
    ``part`` lines have none: their products are paired in parts of about ``part`` products,
    each with the whole order, so the pairs of a large order are made by many tasks.
    """
    held = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id")
    large = cut_lineage(held.groupBy("order_id").count().where(F.col("count") > part).select("order_id"))
    large = bounded(large)
    baskets = held.join(large, "order_id", "left_anti").groupBy("order_id")
    baskets = cut_lineage(baskets.agg(F.array_sort(F.collect_set("product_id")).alias("products")).select("products"))
    in_large = cut_lineage(held.join(large, "order_id", "left_semi").distinct())
    orders = baskets.count() + large.count()

    sizes = baskets.select(F.explode("products").alias("product_id")).unionAll(in_large.select("product_id"))
    sizes = bounded(cut_lineage(sizes.groupBy("product_id").count()))
    firsts = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    later = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = firsts.select("product_a", F.explode(later).alias("product_b")).unionAll(_pairs_in_parts(in_large, part))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for x in "ab":
        pairs = pairs.join(sizes.select(F.col("product_id").alias(f"product_{x}"), F.col("count").alias(f"orders_{x}")), f"product_{x}")
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def _pairs_in_parts(held: DataFrame, part: int) -> DataFrame:
    """Every pair of products of each order, made in parts of about ``part`` products."""
    parts = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part).alias("parts"))
    held = held.join(bounded(parts), "order_id")
    own_part = F.pmod(F.xxhash64("product_id"), F.col("parts"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    left = held.select("order_id", own_part.alias("part"), F.col("product_id").alias("product_a"))
    right = held.select("order_id", every_part.alias("part"), F.col("product_id").alias("product_b"))
    pairs = left.join(right, ["order_id", "part"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.select("product_a", "product_b")
