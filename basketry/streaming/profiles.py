"""Customer profiles kept current while order lines stream in.

Order lines are priced against the fixed catalog (a bounded, broadcast side of a
stream-static join) and folded into per ``(user_id, category)`` state: lines,
counted orders, spend in cents and the latest date. Each micro-batch stores the
groups it changed; the profile is the latest state per group, reduced per user
and joined to the fixed users table exactly as the batch profile is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import pricing, profiles
from basketry.sources import schemas
from basketry.streaming import runner


def order_line_stream(
    spark: SparkSession, folder: str, file_glob: str = "*", files_per_batch: int | None = None
) -> DataFrame:
    """Order lines as a stream of Parquet files under ``folder``."""
    reader = spark.readStream.schema(schemas.ORDER_LINES).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_profile_state(
    order_lines: DataFrame, products: DataFrame, output_dir: str, checkpoint_dir: str
) -> None:
    """Consumes the available order lines and stores the changed per-category state."""
    priced = pricing.priced_lines(order_lines, products)
    runner.run_to_end(
        profiles.category_stats(priced), output_dir, checkpoint_dir, merge=lambda stored: runner.newest_rows(stored, ["user_id", "category"])
    )


def current_profiles(spark: SparkSession, users: DataFrame, output_dir: str) -> DataFrame:
    """One profile per users row from the stored state, ordered by ``user_id``."""
    batches = runner.stored_batches(spark, output_dir)
    if batches is None:
        state = spark.createDataFrame(
            [],
            "user_id string, category string, category_count long, counted_orders long, "
            "spend_cents long, last_order_date date",
        )
    else:
        state = runner.latest_per_key(batches, ["user_id", "category"])
    groups = profiles.groups_from_stats(users, profiles.user_stats(state))
    return profiles.expand_copies(
        groups.select(*schemas.PROFILE_COLUMNS, "copies"), profiles.profile_order()
    )
