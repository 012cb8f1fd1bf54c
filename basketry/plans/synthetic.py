"""Synthetic retail data jobs: sizes come from the shipped tables unless given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import profiles, synthetic
from basketry.plans import order_files
from basketry.sources import tables
from basketry.sources.storage import new_work_dir

DEFAULT_SEED = 42


def _distinct_ids(df: DataFrame, key: str) -> int:
    return df.select(key).where(F.col(key).isNotNull()).distinct().count()


def default_sizes(spark: SparkSession, data_dir: str) -> tuple[int, int, int]:
    """(order lines, distinct user ids, distinct product ids) of the shipped tables."""
    return (
        tables.read_order_lines(spark, data_dir).count(),
        _distinct_ids(tables.read_users(spark, data_dir), "user_id"),
        _distinct_ids(tables.read_products(spark, data_dir), "product_id"),
    )


def synthetic_users(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Seeded users, as many as the distinct user ids of the shipped table unless ``n`` is given."""
    size = n if n is not None else _distinct_ids(tables.read_users(spark, data_dir), "user_id")
    return synthetic.users(spark, size, seed)


def synthetic_products(
    spark: SparkSession, data_dir: str, n: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Seeded products, as many as the distinct product ids of the shipped table unless ``n`` is given."""
    size = n if n is not None else _distinct_ids(tables.read_products(spark, data_dir), "product_id")
    return synthetic.products(spark, size, seed)


def _sizes(spark, data_dir, n, n_users, n_products):
    if n is None or n_users is None or n_products is None:
        d_n, d_users, d_products = default_sizes(spark, data_dir)
        n = d_n if n is None else n
        n_users = d_users if n_users is None else n_users
        n_products = d_products if n_products is None else n_products
    return n, n_users, n_products


def synthetic_orders(
    spark: SparkSession,
    data_dir: str,
    n: int | None = None,
    n_users: int | None = None,
    n_products: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Seeded order lines whose ids all resolve to the generated users and products."""
    n, n_users, n_products = _sizes(spark, data_dir, n, n_users, n_products)
    return synthetic.orders(spark, n, n_users, n_products, seed)


def synthetic_orders_for_tables(
    spark: SparkSession, data_dir: str, n: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Seeded order lines drawn over the distinct ids of the shipped users and products."""
    return synthetic.orders_for_tables(
        tables.read_users(spark, data_dir), tables.read_products(spark, data_dir), n, seed
    )


def write_dataset(
    spark: SparkSession, output: str, n_users: int, n_products: int, n_orders: int, seed: int
) -> None:
    """Generates the three tables and writes them as CSV folders under ``output``."""
    order_files.write_shop_csv(
        synthetic.users(spark, n_users, seed),
        synthetic.products(spark, n_products, seed),
        synthetic.orders(spark, n_orders, n_users, n_products, seed),
        output,
    )


def synthetic_retail_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_users: int | None = None,
    n_products: int | None = None,
    n_orders: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Writes users.csv, products.csv and orders.csv and reports rows and unresolved keys."""
    n_orders, n_users, n_products = _sizes(spark, data_dir, n_orders, n_users, n_products)
    target = output or new_work_dir(spark, "synthetic-retail")
    write_dataset(spark, target, n_users, n_products, n_orders, seed)
    users, products, orders = order_files.read_shop_csv(spark, target)
    unresolved = orders.join(users.select("user_id"), "user_id", "left_anti").count() + orders.join(
        products.select("product_id"), "product_id", "left_anti"
    ).count()
    report = [
        ("users", users.count(), 0),
        ("products", products.count(), 0),
        ("orders", orders.count(), unresolved),
    ]
    return spark.createDataFrame(report, "table_name string, row_count long, unresolved_keys long")


def synthetic_user_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_users: int | None = None,
    n_products: int | None = None,
    n_orders: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate, write as CSV, read back and profile: the whole mock-data workflow."""
    n_orders, n_users, n_products = _sizes(spark, data_dir, n_orders, n_users, n_products)
    target = output or new_work_dir(spark, "synthetic-profile")
    write_dataset(spark, target, n_users, n_products, n_orders, seed)
    users, products, orders = order_files.read_shop_csv(spark, target)
    return profiles.user_profiles(users, products, orders)
