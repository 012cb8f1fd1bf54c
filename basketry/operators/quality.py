"""Data quality checks on the raw exports.

These surface what silently changes profiles: repeated rows, nulls, order lines
whose product or user is unknown, odd quantities, early dates and dimension ids
listed more than once.

Unknown-key checks never shuffle the order lines by a skewed key. The distinct ids
of the lines and of the dimension are grouped together (map-side combining absorbs
the hot account), and only the unknown ids - a small set - are joined back to the
lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import bounded
from basketry.sources.schemas import ORDER_LINE_COLUMNS
from basketry.sources.storage import cut_lineage

# The checks of the order lines quality report, in report order.
QUALITY_CHECKS = [
    "rows",
    "repeated_rows",
    "null_order_id",
    "null_user_id",
    "null_product_id",
    "null_quantity",
    "null_order_date",
    "unknown_product",
    "unknown_user",
    "non_positive_quantity",
    "before_2022",
]


def unknown_ids(order_lines: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ``key`` values of the lines that no ``dimension`` row carries, stored.

    One aggregation finds them. An anti join would be moved before the lines are made
    distinct, and then sort all lines of a hot key in one task.
    """
    used = order_lines.select(key, F.lit(False).alias("listed"))
    listed = dimension.select(key, F.lit(True).alias("listed"))
    ids = used.unionAll(listed).where(F.col(key).isNotNull()).groupBy(key).agg(F.max("listed").alias("listed"))
    return cut_lineage(ids.where(~F.col("listed")).select(key))


def flag_unknown_keys(order_lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with boolean ``known_product`` and ``known_user`` columns."""
    flagged = order_lines
    for name, dimension in (("product", products), ("user", users)):
        unknown = bounded(unknown_ids(order_lines, dimension, f"{name}_id")).withColumn(f"unknown_{name}", F.lit(True))
        flagged = flagged.join(unknown, f"{name}_id", "left")
    return flagged.select(
        *ORDER_LINE_COLUMNS,
        (F.col("product_id").isNotNull() & F.col("unknown_product").isNull()).alias("known_product"),
        (F.col("user_id").isNotNull() & F.col("unknown_user").isNull()).alias("known_user"),
    )


def orphan_order_lines(order_lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Lines a profile leaves out: ``unknown_product`` first, otherwise ``unknown_user``."""
    flagged = flag_unknown_keys(order_lines, users, products)
    reason = F.when(~F.col("known_product"), F.lit("unknown_product")).when(
        ~F.col("known_user"), F.lit("unknown_user")
    )
    return flagged.select(*ORDER_LINE_COLUMNS, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def repeated_rows(order_lines: DataFrame, passes: int = 4) -> DataFrame:
    """One row with the number of ``rows`` beyond the first of each group of equal ones.

    Nearly all lines differ, so a task keeps about all lines it reads in memory until it
    hands them on. Each of the ``passes`` reads all lines and keeps its share of them.
    """
    share = F.pmod(F.xxhash64(*ORDER_LINE_COLUMNS), F.lit(passes))
    copies = F.count(F.lit(1)).alias("copies")
    groups = [order_lines.where(share == i).groupBy(*ORDER_LINE_COLUMNS).agg(copies).select("copies") for i in range(passes)]
    return reduce(DataFrame.unionAll, groups).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0).cast("long")).alias("rows"))


def order_lines_quality_report(
    order_lines: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """One row per check with the number of order lines meeting it; all checks appear."""
    c = F.col

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    flagged = flag_unknown_keys(order_lines, users, products)
    simple = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        n(c("order_id").isNull()).alias("null_order_id"),
        n(c("user_id").isNull()).alias("null_user_id"),
        n(c("product_id").isNull()).alias("null_product_id"),
        n(c("quantity").isNull()).alias("null_quantity"),
        n(c("order_date").isNull()).alias("null_order_date"),
        n(c("product_id").isNotNull() & ~c("known_product")).alias("unknown_product"),
        n(c("user_id").isNotNull() & ~c("known_user")).alias("unknown_user"),
        n(c("quantity") <= 0).alias("non_positive_quantity"),
        n(c("order_date") < F.lit("2022-01-01").cast("date")).alias("before_2022"),
    )
    names = [name for name in QUALITY_CHECKS if name != "repeated_rows"]
    stacked = simple.select(
        F.stack(F.lit(len(names)), *[x for name in names for x in (F.lit(name), c(name))]).alias(
            "check", "rows"
        )
    )
    repeats = repeated_rows(order_lines).select(F.lit("repeated_rows").alias("check"), "rows")
    return stacked.unionByName(repeats).select("check", c("rows").cast("long").alias("rows"))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Ids occurring in more than one row: copies and distinct full rows (nulls equal)."""
    per_row = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = per_row.groupBy(key).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("key"),
        "copies",
        "variants",
    )


def dimension_key_check(users: DataFrame, products: DataFrame) -> DataFrame:
    """User and product ids listed more than once, with their copies and variants."""
    parts = [duplicate_keys(users, "user_id", "users"), duplicate_keys(products, "product_id", "products")]
    return reduce(DataFrame.unionByName, parts)
