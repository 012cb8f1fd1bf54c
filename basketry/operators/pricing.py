"""Pricing order lines against the product catalog.

A priced line is one pair of an order line and a catalog row with exactly the
same ``product_id``: unknown or null products drop the line, a product listed
twice doubles it, and repeated order lines repeat. The line amount is
``quantity x price`` with the price taken in whole cents.

The catalog is a bounded dimension, so after a size check it is broadcast and the
order lines are priced where they are read, without a shuffle; a hot product or
buyer therefore costs nothing extra here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import amount_cents, cents_to_amount
from basketry.operators.joins import bounded
from basketry.sources.schemas import ORDER_LINE_COLUMNS


def catalog_side(products: DataFrame, columns: list[str]) -> DataFrame:
    """The catalog columns a pricing join needs, broadcast when small enough."""
    return bounded(products.select("product_id", *columns).where(F.col("product_id").isNotNull()))


def priced_lines(
    order_lines: DataFrame, products: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Order line columns plus ``category``, ``price``, any ``extra`` catalog columns and ``amount_cents``."""
    catalog = catalog_side(products, [*extra, "category", "price"])
    joined = order_lines.join(catalog, "product_id", "inner")
    return joined.select(
        *ORDER_LINE_COLUMNS,
        *extra,
        "category",
        "price",
        amount_cents("quantity", "price").alias("amount_cents"),
    )


def priced_order_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every matching (order line, product) pair with the catalog data and ``item_total_spent``."""
    lines = priced_lines(order_lines, products, extra=("product_name",))
    return lines.select(
        *ORDER_LINE_COLUMNS,
        "product_name",
        "category",
        "price",
        cents_to_amount("amount_cents").alias("item_total_spent"),
    )
