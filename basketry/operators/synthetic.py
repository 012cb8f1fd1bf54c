"""Seeded synthetic retail data of any size.

Every row is a pure function of its 1-based ordinal and the seed: a draw is the
first 15 hex digits of ``md5("<seed>:<field>:<ordinal>")`` read as a 60-bit
integer. Rows therefore do not depend on how ``spark.range`` splits the work,
and any engine with md5 can reproduce them.

Domains: ids are a prefix plus the ordinal padded to at least three digits
(``user001``, ``user1000``); ages 18-70; prices 5.00-500.00 in whole cents;
quantities 1-5; order dates 2022-01-01 to 2023-12-30 (the end of 2023 is never
drawn); a product's name carries a category drawn independently of its
``category`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.joins import bounded
from basketry.sources.storage import cut_lineage

# Home cities of generated users.
CITIES = [
    "New York",
    "Los Angeles",
    "Chicago",
    "Houston",
    "Phoenix",
    "Philadelphia",
    "San Antonio",
    "San Diego",
]

# Product categories of the generated catalog.
CATEGORIES = ["Electronics", "Books", "Clothing", "Home Goods", "Sports", "Toys"]

FIRST_ORDER_DAY = "2022-01-01"
ORDER_DAYS = 729  # 2022-01-01 up to and including 2023-12-30
MIN_PRICE_CENTS = 500
MAX_PRICE_CENTS = 50_000


def draw(seed: int, field: str, ordinal: Column) -> Column:
    """A 60-bit pseudo-random integer determined by seed, field name and ordinal."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(field), ordinal.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def uniform_int(seed: int, field: str, ordinal: Column, low: int, high: int) -> Column:
    """Uniform integer in ``[low, high]``, both inclusive."""
    return (F.lit(low) + F.pmod(draw(seed, field, ordinal), F.lit(high - low + 1))).cast("long")


def choice(values: list[str], seed: int, field: str, ordinal: Column) -> Column:
    """One of ``values``, uniformly."""
    index = uniform_int(seed, field, ordinal, 1, len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def padded_id(prefix: str, ordinal: Column) -> Column:
    """``prefix`` plus the ordinal padded with zeros to at least three digits."""
    return F.format_string(prefix + "%03d", ordinal.cast("long"))


def _ordinals(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "i")


def users(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` users: ``user_id``, ``name`` (``User <i>``), ``age`` 18-70, ``city``."""
    i = F.col("i")
    return _ordinals(spark, n, partitions).select(
        padded_id("user", i).alias("user_id"),
        F.concat(F.lit("User "), i.cast("string")).alias("name"),
        uniform_int(seed, "age", i, 18, 70).cast("int").alias("age"),
        choice(CITIES, seed, "city", i).alias("city"),
    )


def products(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` catalog rows: ``product_id``, ``product_name``, ``category``, ``price``."""
    i = F.col("i")
    cents = uniform_int(seed, "price", i, MIN_PRICE_CENTS, MAX_PRICE_CENTS)
    return _ordinals(spark, n, partitions).select(
        padded_id("prod", i).alias("product_id"),
        F.concat(choice(CATEGORIES, seed, "name_category", i), F.lit(" Item "), i.cast("string")).alias(
            "product_name"
        ),
        choice(CATEGORIES, seed, "category", i).alias("category"),
        (cents.cast("double") / F.lit(100.0)).cast("float").alias("price"),
    )


def _order_common(seed: int, i: Column) -> list[Column]:
    return [
        uniform_int(seed, "quantity", i, 1, 5).cast("int").alias("quantity"),
        F.date_add(
            F.lit(FIRST_ORDER_DAY).cast("date"),
            uniform_int(seed, "date", i, 0, ORDER_DAYS - 1).cast("int"),
        ).alias("order_date"),
    ]


def orders(
    spark: SparkSession,
    n: int,
    n_users: int,
    n_products: int,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` order lines over the generated ids ``user001..`` and ``prod001..``."""
    i = F.col("i")
    return _ordinals(spark, n, partitions).select(
        padded_id("order", i).alias("order_id"),
        padded_id("user", uniform_int(seed, "user", i, 1, n_users)).alias("user_id"),
        padded_id("prod", uniform_int(seed, "product", i, 1, n_products)).alias("product_id"),
        *_order_common(seed, i),
    )


def dense_index(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Distinct non-null ``key`` values numbered 0..m-1 in binary order, and m.

    Range partitioning sorts the values across partitions; each partition numbers
    its own rows and adds the count of all earlier partitions. The partitioned
    values are stored once so both passes see the same split.
    """
    ids = df.select(key).where(F.col(key).isNotNull()).distinct()
    ranged = cut_lineage(ids.repartitionByRange(key).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so the running sum below sees only a few hundred rows.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1
    )
    indexed = local.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + F.col("_local")).alias("_idx")
    )
    return indexed, ranged.count()


def orders_for_tables(users_df: DataFrame, products_df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``n`` order lines drawing uniformly from the distinct ids of existing tables."""
    spark = users_df.sparkSession
    user_index, n_users = dense_index(users_df, "user_id")
    product_index, n_products = dense_index(products_df, "product_id")
    if n_users == 0 or n_products == 0:
        raise ValueError("both tables need at least one non-null id")
    i = F.col("i")
    drawn = _ordinals(spark, n).select(
        i,
        padded_id("order", i).alias("order_id"),
        uniform_int(seed, "user", i, 0, n_users - 1).alias("_user_idx"),
        uniform_int(seed, "product", i, 0, n_products - 1).alias("_product_idx"),
        *_order_common(seed, i),
    )
    users_by_idx = bounded(user_index.withColumnRenamed("_idx", "_user_idx"))
    products_by_idx = bounded(product_index.withColumnRenamed("_idx", "_product_idx"))
    joined = drawn.join(users_by_idx, "_user_idx").join(products_by_idx, "_product_idx")
    return joined.select("order_id", "user_id", "product_id", "quantity", "order_date")
