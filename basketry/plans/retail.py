"""Retail jobs: customer profiles, per-buyer statistics, rollups and quality reports.

Each job reads the users, products and order lines tables of ``data_dir`` with
their fixed schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import forecast, history, pricing, profiles, quality, recommendations, rollups, segments, sketches
from basketry.sources import tables
from basketry.sources.schemas import PROFILE_COLUMNS


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.priced_lines(
        tables.read_order_lines(spark, data_dir), tables.read_products(spark, data_dir)
    )


def _profile_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    users = tables.read_users(spark, data_dir)
    return profiles.profile_groups(users, _priced(spark, data_dir))


def _profiles_with_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.expand_copies(_profile_groups(spark, data_dir))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One customer profile per users row, ordered by user_id with nulls first."""
    return profiles.user_profiles(
        tables.read_users(spark, data_dir),
        tables.read_products(spark, data_dir),
        tables.read_order_lines(spark, data_dir),
    )


def user_profile_since(
    spark: SparkSession, data_dir: str, since: dt.date | str = "2023-07-01"
) -> DataFrame:
    """The customer profile over order lines dated on or after ``since`` only.

    The date filter reaches the Parquet scan; users left without lines show the
    empty profile.
    """
    lines = tables.read_order_lines(spark, data_dir).where(
        F.col("order_date") >= F.lit(str(since)).cast("date")
    )
    return profiles.user_profiles(
        tables.read_users(spark, data_dir), tables.read_products(spark, data_dir), lines
    )


def user_profile_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` profiles in user_id order, as the profile job prints them."""
    return profiles.first_profiles(
        tables.read_users(spark, data_dir),
        tables.read_products(spark, data_dir),
        tables.read_order_lines(spark, data_dir),
        n,
    )


def shared_star_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Users, products and order lines mapped from the customer/part/lineitem star schema."""
    def read(name: str) -> DataFrame:
        return tables.read_table(spark, data_dir, name)

    nation = read("nation").select("n_nationkey", "n_name")
    users = read("customer").join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "inner").select(
        F.col("c_custkey").alias("user_id"),
        F.col("c_name").alias("name"),
        (F.lit(18) + F.pmod(F.col("c_custkey"), F.lit(53))).cast("int").alias("age"),
        F.col("n_name").alias("city"),
    )
    products = read("part").select(
        F.col("p_partkey").alias("product_id"),
        F.col("p_name").alias("product_name"),
        F.col("p_type").alias("category"),
        F.col("p_retailprice").alias("price"),
    )
    orders = read("orders").select("o_orderkey", "o_custkey", "o_orderdate")
    lines = read("lineitem").join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "inner").select(
        F.col("l_orderkey").alias("order_id"),
        F.col("o_custkey").alias("user_id"),
        F.col("l_partkey").alias("product_id"),
        F.col("l_quantity").cast("int").alias("quantity"),
        F.col("o_orderdate").cast("date").alias("order_date"),
    )
    return users, products, lines


def user_profile_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer profile over the shared star-schema tables (integer user ids)."""
    users, products, lines = shared_star_tables(spark, data_dir)
    return profiles.user_profiles(users, products, lines)


def priced_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines joined to their catalog rows, with the line amount."""
    return pricing.priced_order_lines(
        tables.read_order_lines(spark, data_dir), tables.read_products(spark, data_dir)
    )


def user_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer of priced lines: orders, spend, average line value, latest date."""
    return profiles.user_order_totals(_priced(spark, data_dir))


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced lines per buyer and category."""
    return profiles.user_category_counts(_priced(spark, data_dir))


def user_category_share(spark: SparkSession, data_dir: str, min_share: float = 0.0) -> DataFrame:
    """Each category's share of its buyer's priced lines, at least ``min_share``."""
    return profiles.user_category_share(_priced(spark, data_dir), min_share)


def user_favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's favorite category."""
    return profiles.user_favorite_category(_priced(spark, data_dir))


def user_top_categories(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each buyer's top ``k`` categories by priced lines."""
    return profiles.user_top_categories(_priced(spark, data_dir), k)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, revenue and buyers per product category."""
    return rollups.category_revenue(_priced(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and buyers per calendar month of the order date."""
    return rollups.monthly_revenue(_priced(spark, data_dir))


def city_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer profiles rolled up by city."""
    return rollups.city_profile_summary(_profile_groups(spark, data_dir))


def favorite_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many profiles have each favorite category, and their share."""
    return rollups.favorite_category_distribution(_profile_groups(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest total spend, ranked."""
    return rollups.top_spenders(_profile_groups(spark, data_dir), k)


def order_lines_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of order line problems that silently change profiles."""
    return quality.order_lines_quality_report(
        tables.read_order_lines(spark, data_dir),
        tables.read_users(spark, data_dir),
        tables.read_products(spark, data_dir),
    )


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and product ids listed more than once."""
    return quality.dimension_key_check(
        tables.read_users(spark, data_dir), tables.read_products(spark, data_dir)
    )


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that profiles leave out, with the reason."""
    return quality.orphan_order_lines(
        tables.read_order_lines(spark, data_dir),
        tables.read_users(spark, data_dir),
        tables.read_products(spark, data_dir),
    )


# The customer profile as one Spark SQL statement over the views users, products
# and order_lines. Money is summed in whole cents, like the DataFrame job. Exact
# copies of a users row are joined once and restored in chunks of 10,000 whose
# number ends the sort key, so no sorted partition gets more equal keys than that.
PROFILE_STATEMENT = """
WITH priced AS (
  SELECT l.order_id, l.user_id, l.order_date, p.category,
         CAST(l.quantity AS BIGINT) * CAST(ROUND(CAST(p.price AS DOUBLE) * 100D) AS BIGINT) AS amount_cents
  FROM order_lines l JOIN products p ON l.product_id = p.product_id
), per_category AS (
  SELECT user_id, category, COUNT(*) AS category_count, COUNT(order_id) AS counted_orders,
         SUM(amount_cents) AS spend_cents, MAX(order_date) AS last_order_date
  FROM priced GROUP BY user_id, category
), per_user AS (
  SELECT user_id, SUM(counted_orders) AS total_orders, COALESCE(SUM(spend_cents), 0L) AS spend_cents,
         MAX(last_order_date) AS last_order_date,
         MIN_BY(category, STRUCT(-category_count, category IS NULL, category)) AS favorite_category
  FROM per_category GROUP BY user_id
), distinct_users AS (
  SELECT user_id, name, age, city, COUNT(*) AS copies FROM users GROUP BY user_id, name, age, city
), profiles AS (
  SELECT u.user_id, u.name, u.age, u.city, u.copies,
         COALESCE(t.total_orders, 0L) AS total_orders,
         CAST(COALESCE(t.spend_cents, 0L) AS DOUBLE) / 100D AS total_spent,
         CASE WHEN t.total_orders > 0 THEN CAST(t.spend_cents AS DOUBLE) / 100D / t.total_orders
              ELSE 0D END AS avg_order_value,
         t.favorite_category, t.last_order_date
  FROM distinct_users u LEFT JOIN per_user t ON u.user_id = t.user_id
), chunks AS (
  SELECT p.*, chunk, CAST(LEAST(10000L, copies - chunk * 10000L) AS INT) AS chunk_rows
  FROM profiles p LATERAL VIEW explode(sequence(0L, (copies - 1L) DIV 10000L)) c AS chunk
)
SELECT user_id, name, age, city, total_orders, total_spent, avg_order_value,
       favorite_category, last_order_date
FROM chunks LATERAL VIEW explode(array_repeat(true, chunk_rows)) r AS one_copy
ORDER BY user_id ASC NULLS FIRST, name ASC NULLS FIRST, age ASC NULLS FIRST, city ASC NULLS FIRST, chunk
"""


def user_profile_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers views users, products and order_lines and answers the profile in SQL."""
    tables.read_users(spark, data_dir).createOrReplaceTempView("users")
    tables.read_products(spark, data_dir).createOrReplaceTempView("products")
    tables.read_order_lines(spark, data_dir).createOrReplaceTempView("order_lines")
    return spark.sql(PROFILE_STATEMENT).select(*PROFILE_COLUMNS)


def approx_spend_quantiles(
    spark: SparkSession, data_dir: str, percentiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate percentiles of total spend over profiles of customers who bought something."""
    groups = _profile_groups(spark, data_dir).where(F.col("last_order_date").isNotNull())
    buyers = profiles.expand_copies(groups, spread=True)
    return sketches.approx_quantiles(buyers, "total_spent", list(percentiles))


def approx_buyers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per product category (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct_by(_priced(spark, data_dir), "category", "user_id", "buyers")


def customer_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Customers grouped into ``k`` segments by order count, spend and average line value."""
    return segments.customer_segments(_profile_groups(spark, data_dir), k=k, weight="copies")


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units, revenue and distinct buyers per product category and calendar month."""
    return rollups.category_monthly_revenue(_priced(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers by month of first purchase: how many come back in each later month, and their spend."""
    return rollups.cohort_retention(_priced(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found in the same orders, with how much more often than by chance."""
    return rollups.products_bought_together(tables.read_order_lines(spark, data_dir))


def repurchase_forecast(spark: SparkSession, data_dir: str, since: dt.date | str = "2023-07-01", days: int = 90) -> DataFrame:
    """For everyone who bought before ``since``: the forecast that they buy again within ``days``, and whether they did."""
    day = since if isinstance(since, dt.date) else dt.date.fromisoformat(since)
    return forecast.repurchase_forecast(tables.read_order_lines(spark, data_dir), day, days)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's data over time, from the repeated account exports, with the spend of each period."""
    return history.user_history(tables.read_user_exports(spark, data_dir), _priced(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str, since: dt.date | str = "2023-07-01", k: int = 10) -> DataFrame:
    """The ``k`` products that everyone who bought before ``since`` is most likely to buy next, none of them bought yet."""
    day = since if isinstance(since, dt.date) else dt.date.fromisoformat(since)
    return recommendations.recommend(tables.read_order_lines(spark, data_dir), tables.read_products(spark, data_dir), day, k)
