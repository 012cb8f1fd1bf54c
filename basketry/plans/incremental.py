"""The stored customer profile kept current from newly exported order files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import order_csv, profile_store
from basketry.sources import tables
from basketry.sources.storage import new_work_dir


def _folded(spark: SparkSession, data_dir: str, store: str, log_changes: bool = False) -> None:
    users = tables.read_users(spark, data_dir)
    products = tables.read_products(spark, data_dir)
    if not profile_store.exists(spark, store):
        profile_store.initialize(spark, store, users, products, tables.read_order_lines(spark, data_dir))
    new_lines = order_csv.parse_order_lines(tables.spread(tables.read_order_csv(spark, data_dir)))
    profile_store.fold(spark, store, users, products, new_lines, log_changes=log_changes)


def user_profile_incremental(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stores the profile over the order lines table, then folds in the raw order files.

    Only the first run on a ``store`` takes the order lines table; later ones go on from
    what is stored and fold in the files that are new. The raw files are parsed like the
    batch parser (bad fields null), and each is folded in once.
    """
    store = store or new_work_dir(spark, "profile-store")
    _folded(spark, data_dir, store)
    return profile_store.current(spark, store)


def user_profile_incremental_touched(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Folds in the raw order files likewise, and tells how each export day changed its users' totals.

    One row for each day and user with new lines, known users only; files without a day come
    last. The log grows with every run on the ``store``, each of which goes on from the totals
    that the one before left.
    """
    store = store or new_work_dir(spark, "profile-store")
    _folded(spark, data_dir, store, log_changes=True)
    return profile_store.changes(spark, store).drop("run")
