"""Money arithmetic in whole cents.

Catalog prices arrive as 32-bit floats with two decimals in intent. Prices are
rounded to whole cents once, line amounts and sums are exact 64-bit integers, and
only the final figure becomes a double. Sums are then independent of partitioning
and summation order, which a float or double sum is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.text import as_column


def price_cents(price: str | Column) -> Column:
    """Price rounded half away from zero to whole cents, as bigint; null stays null."""
    return F.round(as_column(price).cast("double") * F.lit(100.0)).cast("long")


def amount_cents(quantity: str | Column, price: str | Column) -> Column:
    """Line amount ``quantity x price`` in cents; null when either is null."""
    return as_column(quantity).cast("long") * price_cents(price)


def cents_to_amount(cents: str | Column) -> Column:
    """Cents as a double amount in currency units."""
    return as_column(cents).cast("double") / F.lit(100.0)
