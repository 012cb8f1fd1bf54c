"""A stored customer profile table kept current by folding in new order lines.

Every run adds its own files to the store folder and leaves older ones as they are:

* ``state/run=<run>/`` - per ``(user_id, category)`` statistics (lines, counted orders,
  spend in cents, latest date) of the lines that the run took in;
* ``touched/run=<run>/`` - the users with new lines, or whose users rows changed;
* ``profile/run=<run>/`` - the profile rows of those users, which replace their older ones;
* ``ledger/run=<run>/`` - the order files that the run folded in;
* ``changes/run=<run>/`` - if asked for, the totals of users before and after each export day;
* ``manifest/run=<run>/`` - the runs that make up the store after this one.

The statistics are sums, counts and maxima, so adding them up over the runs gives exactly
what a full recomputation would. The manifest is written last and is the commit: a run
that dies earlier leaves nothing visible, and the next run folds its files again. Runs are
named so they sort in time. After ``MOST_RUNS`` of them, the store is written anew as one,
so reading doesn't slow down with its age.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from basketry.functions.money import amount_cents, cents_to_amount
from basketry.operators import order_csv, pricing, profiles
from basketry.operators.joins import bounded
from basketry.sources.schemas import PROFILE_COLUMNS
from basketry.sources.storage import cut_lineage, is_missing

MOST_RUNS = 16


def _new_run() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def live_runs(spark: SparkSession, store: str) -> list[str]:
    """The runs that make up the store, oldest first; none for a new store."""
    try:
        commits = spark.read.parquet(f"{store}/manifest")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return []
    latest = commits.agg(F.max("run")).first()[0]
    return sorted(r.live for r in commits.where(F.col("run") == F.lit(latest)).select("live").collect())


def exists(spark: SparkSession, store: str) -> bool:
    """True once a run has been committed to ``store``."""
    return bool(live_runs(spark, store))


def _read(spark: SparkSession, store: str, kind: str, runs: list[str]) -> DataFrame:
    return spark.read.option("basePath", f"{store}/{kind}").parquet(*(f"{store}/{kind}/run={run}" for run in runs))


def _commit(spark: SparkSession, store: str, run: str, live: list[str]) -> None:
    spark.range(1).select(F.explode(F.array(*map(F.lit, live))).alias("live")).write.parquet(f"{store}/manifest/run={run}")


def _of_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows whose ``user_id`` is among ``users``; null is an id like any other."""
    wanted = bounded(users.select(F.col("user_id").alias("_wanted")))
    return rows.join(wanted, F.col("user_id").eqNullSafe(F.col("_wanted")), "left_semi")


def _line_state(lines: DataFrame, products: DataFrame) -> DataFrame:
    return profiles.category_stats(pricing.priced_lines(lines.where(F.col("user_id").isNotNull()), products))


def _summed(state: DataFrame) -> DataFrame:
    """The statistics of several runs as one row for each user and category."""
    return state.groupBy("user_id", "category").agg(
        F.sum("category_count").alias("category_count"),
        F.sum("counted_orders").alias("counted_orders"),
        F.sum("spend_cents").alias("spend_cents"),
        F.max("last_order_date").alias("last_order_date"),
    )


def _profile_groups(users: DataFrame, state: DataFrame) -> DataFrame:
    """Profile rows per distinct users row, with ``copies``; restored when the store is read."""
    return profiles.groups_from_stats(users, profiles.user_stats(state)).select(*PROFILE_COLUMNS, "copies")


def _stored_groups(spark: SparkSession, store: str, runs: list[str]) -> DataFrame:
    """Every user's profile rows from the newest run that touched the user."""
    rows = _read(spark, store, "profile", runs)
    if len(runs) > 1:
        touched = _read(spark, store, "touched", runs[1:])
        newest = touched.groupBy(F.col("user_id").alias("_user")).agg(F.max("run").alias("_newest"))
        rows = rows.join(bounded(newest), F.col("user_id").eqNullSafe(F.col("_user")), "left")
        rows = rows.where(F.col("_newest").isNull() | (F.col("_newest") == F.col("run")))
    return rows.select(*PROFILE_COLUMNS, "copies")


def _changed_users(users: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids whose users rows are not those that the stored profiles were made from."""
    now = profiles.collapse_copies(users)
    both = now.withColumn("side", F.lit(1)).unionByName(stored.select(now.columns).withColumn("side", F.lit(-1)))
    return both.groupBy(now.columns).agg(F.sum("side").alias("side")).where("side != 0").select("user_id")


def initialize(spark: SparkSession, store: str, users: DataFrame, products: DataFrame, lines: DataFrame) -> str:
    """Stores the profile over ``lines`` as the first run."""
    run = _new_run()
    _line_state(lines, products).write.parquet(f"{store}/state/run={run}")
    _profile_groups(users, _read(spark, store, "state", [run])).write.parquet(f"{store}/profile/run={run}")
    _commit(spark, store, run, [run])
    return run


def _of_committed_runs(spark: SparkSession, store: str, kind: str, schema: str) -> DataFrame:
    """What all committed runs wrote of one kind, also those merged since; empty if none did."""
    try:
        written = spark.read.parquet(f"{store}/{kind}")
        committed = spark.read.parquet(f"{store}/manifest").select("run").distinct()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], f"{schema}, run string")
    return written.join(bounded(committed), "run", "left_semi")


def folded_files(spark: SparkSession, store: str) -> DataFrame:
    """Files folded in by committed runs."""
    return _of_committed_runs(spark, store, "ledger", "file_path string").select("file_path")


def _day_changes(fresh: DataFrame, products: DataFrame, users: DataFrame, state: DataFrame) -> DataFrame:
    """Every user's totals before and after each export day that has lines of theirs, from the totals in ``state`` on."""
    dated = fresh.where("user_id is not null").withColumn("export_day", order_csv.export_day("file_path"))
    lines = dated.groupBy("user_id", "export_day").agg(F.count(F.lit(1)).alias("new_lines"))
    priced = dated.join(pricing.catalog_side(products, ["price"]), "product_id")
    added = priced.groupBy(F.col("user_id").alias("_user"), F.col("export_day").alias("_day")).agg(
        F.count("order_id").alias("orders"), F.sum(amount_cents("quantity", "price")).alias("cents")
    )
    earlier = state.groupBy("user_id").agg(F.sum("counted_orders").alias("old_orders"), F.sum("spend_cents").alias("old_cents"))
    known = lines.join(users.select("user_id").distinct(), "user_id", "left_semi").join(earlier, "user_id", "left")
    days = known.join(added, (F.col("user_id") == F.col("_user")) & F.col("export_day").eqNullSafe(F.col("_day")), "left")
    so_far = Window.partitionBy("user_id").orderBy(F.col("export_day").asc_nulls_last())

    def total(old: str, new: str, window: WindowSpec) -> Column:
        return F.coalesce(old, F.lit(0)) + F.coalesce(F.sum(new).over(window), F.lit(0))

    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "export_day",
        "user_id",
        "new_lines",
        total("old_orders", "orders", before).alias("total_orders_before"),
        total("old_orders", "orders", so_far).alias("total_orders"),
        cents_to_amount(total("old_cents", "cents", before)).alias("total_spent_before"),
        cents_to_amount(total("old_cents", "cents", so_far)).alias("total_spent"),
    )


def changes(spark: SparkSession, store: str) -> DataFrame:
    """The change log: what each run and export day did to the totals of the users with new lines."""
    schema = (
        "export_day date, user_id string, new_lines long, total_orders_before long, total_orders long, "
        "total_spent_before double, total_spent double"
    )
    return _of_committed_runs(spark, store, "changes", schema)


def fold(
    spark: SparkSession,
    store: str,
    users: DataFrame,
    products: DataFrame,
    new_lines: DataFrame,
    files: DataFrame | None = None,
    log_changes: bool = False,
) -> str | None:
    """Folds in order lines of files not yet in the ledger, and users rows that changed; returns the run or None.

    ``new_lines`` holds parsed order lines with their ``file_path``. Only the profiles of
    users with new lines or changed rows are written. ``files`` has the paths of all files
    taken in, if some may have no lines. With ``log_changes``, ``changes`` tells later what
    each export day did.
    """
    runs, run = live_runs(spark, store), _new_run()
    done = bounded(folded_files(spark, store))
    # Stored once, so that aggregating the new lines and listing their files don't parse them again.
    fresh = cut_lineage(new_lines.join(done, "file_path", "left_anti"))
    taken = fresh if files is None else cut_lineage(files.join(done, "file_path", "left_anti"))
    added = cut_lineage(_line_state(fresh, products))
    changed = _changed_users(users, _stored_groups(spark, store, runs))
    touched = cut_lineage(added.select("user_id").union(changed).distinct())
    if taken.isEmpty() and touched.isEmpty():
        return None
    if log_changes:
        before = _of_users(_read(spark, store, "state", runs), fresh.select("user_id").distinct())
        _day_changes(fresh, products, users, before).write.parquet(f"{store}/changes/run={run}")
    added.write.parquet(f"{store}/state/run={run}")
    touched.write.parquet(f"{store}/touched/run={run}")
    runs = [*runs, run]
    state = _summed(_of_users(_read(spark, store, "state", runs), touched))
    _profile_groups(_of_users(users, touched), state).write.parquet(f"{store}/profile/run={run}")
    taken.select("file_path").distinct().write.parquet(f"{store}/ledger/run={run}")
    _commit(spark, store, run, runs)
    if len(runs) > MOST_RUNS:
        compact(spark, store)
    return run


def compact(spark: SparkSession, store: str) -> str:
    """Writes what all runs hold together as a single new run."""
    runs, run = live_runs(spark, store), _new_run()
    _summed(_read(spark, store, "state", runs)).write.parquet(f"{store}/state/run={run}")
    _stored_groups(spark, store, runs).write.parquet(f"{store}/profile/run={run}")
    _commit(spark, store, run, [run])
    return run


def current(spark: SparkSession, store: str) -> DataFrame:
    """The stored profile table, ordered by ``user_id`` with nulls first."""
    return profiles.expand_copies(_stored_groups(spark, store, live_runs(spark, store)), profiles.profile_order())
