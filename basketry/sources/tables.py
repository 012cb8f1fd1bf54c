"""Readers for the shop's Parquet tables.

Each reader projects the table onto its fixed schema (names, order and types), so
later column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "users"), schemas.USERS)


def read_user_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "user_exports"), schemas.USER_EXPORTS)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "products"), schemas.PRODUCTS)


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "order_lines"), schemas.ORDER_LINES)


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "texts"), schemas.TEXTS)


def read_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "order_csv"), schemas.ORDER_CSV)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the session's cores when its scan yields fewer partitions.

    Large inputs already arrive in many splits and are returned unchanged, so no
    shuffle is added at scale; a small table stored as one row group would
    otherwise leave CPU-heavy work such as tokenizing to a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
