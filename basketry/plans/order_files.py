"""Jobs over raw order export lines and typed CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import ingest, order_csv, profiles, pricing
from basketry.sources import csv, schemas, tables
from basketry.sources.storage import new_work_dir


def _raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.spread(tables.read_order_csv(spark, data_dir))


def order_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of the raw order files parsed with the fixed orders schema."""
    return order_csv.parse_order_lines(_raw_lines(spark, data_dir))


def order_lines_by_export_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered, valid and quarantined per export file, with its export day."""
    return order_csv.lines_by_export_day(_raw_lines(spark, data_dir))


def order_csv_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Failing raw order lines with their first failed check, stored as a quarantine table."""
    target = output or new_work_dir(spark, "order-quarantine")
    failing = order_csv.quarantine(order_csv.checked_lines(_raw_lines(spark, data_dir)))
    failing.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def order_csv_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The order lines table after appending the valid lines of the raw order files.

    Runs the ingest twice; the second run finds every file in the ledger and adds
    nothing.
    """
    target = table_dir or new_work_dir(spark, "order-lines")
    raw = _raw_lines(spark, data_dir)
    ingest.ingest_run(spark, raw, target)
    ingest.ingest_run(spark, raw, target)
    return ingest.order_lines_after_ingest(tables.read_order_lines(spark, data_dir), spark, target)


def csv_round_trip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Order lines written as a CSV folder with a header and read back with the fixed schema."""
    target = output or new_work_dir(spark, "order-lines-csv")
    csv.write_csv(tables.read_order_lines(spark, data_dir), target)
    return csv.read_csv(spark, target, schemas.ORDER_LINES)


def user_profile_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Customer profiles written as a CSV folder (replacing earlier output) and read back."""
    target = output or new_work_dir(spark, "profiles-csv")
    profile = profiles.user_profiles(
        tables.read_users(spark, data_dir),
        tables.read_products(spark, data_dir),
        tables.read_order_lines(spark, data_dir),
    )
    csv.write_csv(profile, target)
    return csv.read_csv(spark, target, schemas.PROFILE)


def read_shop_csv(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ``users.csv``, ``products.csv`` and ``orders.csv`` folders under ``root``, typed."""
    base = root.rstrip("/")
    return (
        csv.read_csv(spark, f"{base}/users.csv", schemas.USERS),
        csv.read_csv(spark, f"{base}/products.csv", schemas.PRODUCTS),
        csv.read_csv(spark, f"{base}/orders.csv", schemas.ORDER_LINES),
    )


def write_shop_csv(users: DataFrame, products: DataFrame, orders: DataFrame, root: str) -> None:
    """Writes the three shop tables as CSV folders under ``root``."""
    base = root.rstrip("/")
    csv.write_csv(users, f"{base}/users.csv")
    csv.write_csv(products, f"{base}/products.csv")
    csv.write_csv(orders, f"{base}/orders.csv")


def run_user_profile_job(spark: SparkSession, data_path: str, preview_rows: int = 20) -> DataFrame:
    """The profile job as shipped: read the three CSV folders under ``data_path`` and profile.

    Prints five rows of each input and the first ``preview_rows`` profiles, and returns all
    profiles.
    """
    users, products, orders = read_shop_csv(spark, data_path)
    for table in (users, products, orders):
        table.show(5, truncate=False)
    profiles.first_profiles(users, products, orders, preview_rows).show(preview_rows, truncate=False)
    return profiles.user_profiles(users, products, orders)


def priced_csv_lines(spark: SparkSession, data_path: str) -> DataFrame:
    """Priced order lines over the CSV folders under ``data_path``."""
    _, products, orders = read_shop_csv(spark, data_path)
    return pricing.priced_order_lines(orders, products)
