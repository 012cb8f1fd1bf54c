"""Customer profiles and the per-buyer statistics they are made of.

The profile of a user holds, over that user's priced lines:

* ``total_orders`` - lines with a non-null ``order_id`` (lines, not distinct orders);
* ``total_spent`` - sum of line amounts, 0.0 when there are none;
* ``avg_order_value`` - ``total_spent / total_orders``, 0.0 when that count is 0;
* ``favorite_category`` - the category with most lines; ties go to the smallest
  category in binary order and a null category loses every tie;
* ``last_order_date`` - the latest non-null order date.

Every metric is decomposable, so the plan makes one pass over the priced lines:
aggregate per ``(user_id, category)`` (partial aggregation absorbs hot buyers on
the map side), reduce those few rows per user, and left-join the users table
once. There is no window and no intermediate sort.

Exact copies of a users row are collapsed into one row with a ``copies`` count
before the join (the count combines on the map side), so even a row exported a
billion times costs one join row. Rollups weight by ``copies``; where rows are
needed they are restored in chunks of ``COPY_CHUNK``, and the chunk number joins
the sort key so a hot row's copies spread over several sorted partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import cents_to_amount
from basketry.operators.pricing import priced_lines
from basketry.sources.schemas import PROFILE_COLUMNS


def favorite_order(count: Column, category: Column) -> Column:
    """Sort key whose minimum is the favorite: most lines, then category ascending, null last."""
    return F.struct(F.negative(count), category.isNull(), category)


def user_category_counts(priced: DataFrame) -> DataFrame:
    """Priced lines per ``(user_id, category)``; null user and null category are groups."""
    return priced.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("category_count"))


def category_stats(priced: DataFrame) -> DataFrame:
    """Per ``(user_id, category)``: line count, counted orders, spend in cents and latest date."""
    return priced.groupBy("user_id", "category").agg(
        F.count(F.lit(1)).alias("category_count"),
        F.count("order_id").alias("counted_orders"),
        F.sum("amount_cents").alias("spend_cents"),
        F.max("order_date").alias("last_order_date"),
    )


def user_stats(stats: DataFrame) -> DataFrame:
    """Per ``user_id`` from :func:`category_stats` rows: orders, spend, latest date and favorite."""
    return stats.groupBy("user_id").agg(
        F.sum("counted_orders").alias("total_orders"),
        F.coalesce(F.sum("spend_cents"), F.lit(0).cast("long")).alias("spend_cents"),
        F.max("last_order_date").alias("last_order_date"),
        F.min_by("category", favorite_order(F.col("category_count"), F.col("category"))).alias(
            "favorite_category"
        ),
    )


def with_amounts(df: DataFrame) -> DataFrame:
    """Adds ``total_spent`` and ``avg_order_value`` from ``spend_cents`` and ``total_orders``."""
    spent = cents_to_amount("spend_cents")
    return df.withColumn("total_spent", spent).withColumn(
        "avg_order_value",
        F.when(F.col("total_orders") > 0, spent / F.col("total_orders")).otherwise(F.lit(0.0)),
    )


def user_order_totals(priced: DataFrame) -> DataFrame:
    """One row per ``user_id`` of priced lines (null user one row): orders, spend, average, latest date."""
    totals = with_amounts(user_stats(category_stats(priced)))
    return totals.select(
        "user_id", "total_orders", "total_spent", "avg_order_value", "last_order_date"
    )


COPY_CHUNK = 10_000


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` (nulls equal) with its number of ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def expand_copies(
    groups: DataFrame, order: list[Column] | None = None, spread: bool = False
) -> DataFrame:
    """Each row of ``groups`` repeated ``copies`` times; sorted by ``order`` when given.

    With ``spread``, the chunks are hash-partitioned by chunk number and user first,
    so the copies of a hot row are produced by many tasks instead of one.
    """
    n = F.col("copies")
    last_chunk = F.floor((n - F.lit(1)) / F.lit(COPY_CHUNK)).cast("long")
    chunked = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("_chunk"))
    sized = chunked.withColumn(
        "_n", F.least(F.lit(COPY_CHUNK).cast("long"), n - F.col("_chunk") * F.lit(COPY_CHUNK)).cast("int")
    )
    if order:
        sized = sized.orderBy(*order, F.col("_chunk").asc())
    elif spread:
        # An explicit partition count, so adaptive execution does not merge the few
        # chunk rows back into one task.
        parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sized = sized.repartition(parts, "_chunk", "user_id")
    repeated = sized.select("*", F.explode(F.array_repeat(F.lit(True), F.col("_n"))).alias("_copy"))
    return repeated.drop("_chunk", "_n", "_copy", "copies")


def profile_groups(users: DataFrame, priced: DataFrame) -> DataFrame:
    """One profile per distinct users row with its ``copies`` and the exact ``spend_cents``."""
    return groups_from_stats(users, user_stats(category_stats(priced)))


def groups_from_stats(users: DataFrame, per_user: DataFrame) -> DataFrame:
    """Profile groups from per-user statistics (see :func:`user_stats`)."""
    joined = collapse_copies(users).join(per_user, "user_id", "left")
    filled = joined.select(
        "user_id",
        "name",
        "age",
        "city",
        F.coalesce("total_orders", F.lit(0).cast("long")).alias("total_orders"),
        F.coalesce("spend_cents", F.lit(0).cast("long")).alias("spend_cents"),
        "favorite_category",
        "last_order_date",
        "copies",
    )
    return with_amounts(filled).select(*PROFILE_COLUMNS, "spend_cents", "copies")


def profiles_with_cents(users: DataFrame, priced: DataFrame) -> DataFrame:
    """One profile per users row, unsorted, with the exact ``spend_cents`` kept."""
    return expand_copies(profile_groups(users, priced))


def profile_order() -> list[Column]:
    """user_id ascending with nulls first; a user_id exported twice is ordered by
    name, age and city, so a preview of the first rows is repeatable."""
    return [F.col(c).asc_nulls_first() for c in ("user_id", "name", "age", "city")]


def user_profiles(users: DataFrame, products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The customer profile, one row per users row, ordered by ``user_id`` (nulls first)."""
    groups = profile_groups(users, priced_lines(order_lines, products))
    return expand_copies(groups.select(*PROFILE_COLUMNS, "copies"), profile_order())


def first_profiles(users: DataFrame, products: DataFrame, order_lines: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` profiles in profile order, without sorting all of them.

    The top ``n`` groups are taken with Spark's top-k operator; each group's copies
    are capped at ``n``, restored and ordered among those few rows only.
    """
    groups = profile_groups(users, priced_lines(order_lines, products)).select(*PROFILE_COLUMNS, "copies")
    top = groups.orderBy(*profile_order()).limit(n)
    capped = top.withColumn("copies", F.least(F.col("copies"), F.lit(n).cast("long")))
    return expand_copies(capped, profile_order()).limit(n)


def user_favorite_category(priced: DataFrame) -> DataFrame:
    """The favorite category of every non-null buyer of priced lines."""
    per_user = user_stats(category_stats(priced.where(F.col("user_id").isNotNull())))
    return per_user.select("user_id", "favorite_category")


def user_category_share(priced: DataFrame, min_share: float = 0.0) -> DataFrame:
    """Each category's share of its buyer's priced lines, kept when ``share >= min_share``."""
    counts = user_category_counts(priced)
    per_user = Window.partitionBy("user_id")
    shares = counts.withColumn(
        "share", F.col("category_count") / F.sum("category_count").over(per_user)
    )
    return shares.where(F.col("share") >= F.lit(float(min_share)))


def user_top_categories(priced: DataFrame, k: int = 3) -> DataFrame:
    """Each non-null buyer's categories ranked by lines (ties: category ascending, null last), top ``k``."""
    counts = user_category_counts(priced.where(F.col("user_id").isNotNull()))
    order = Window.partitionBy("user_id").orderBy(
        F.col("category_count").desc(), F.col("category").asc_nulls_last()
    )
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(k)).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "category", "category_count"
    )
