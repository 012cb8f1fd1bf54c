"""Physical plans: no cartesian products, no row-at-a-time Python, one fact scan for profiles."""

from __future__ import annotations

import pytest

from basketry.plans import order_files, retail, text

BATCH_JOBS = [
    retail.user_profile,
    retail.user_profile_since,
    retail.user_profile_shared,
    retail.user_profile_sql,
    retail.priced_order_lines,
    retail.user_order_totals,
    retail.user_category_counts,
    retail.user_category_share,
    retail.user_favorite_category,
    retail.user_top_categories,
    retail.category_revenue,
    retail.monthly_revenue,
    retail.city_profile_summary,
    retail.favorite_category_distribution,
    retail.top_spenders,
    retail.order_lines_quality_report,
    retail.dimension_key_check,
    retail.orphan_order_lines,
    retail.approx_spend_quantiles,
    retail.approx_buyers_per_category,
    text.word_count,
    text.word_count_normalized,
    text.text_lines,
    text.text_tokens,
    text.top_words,
    text.approx_distinct_words,
    order_files.order_csv_parse,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_cartesian_or_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


@pytest.mark.parametrize("job", [retail.user_profile, retail.city_profile_summary, retail.top_spenders])
def test_profile_reads_order_lines_once(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert plan.count("order_lines.parquet") == 1


def test_profile_prunes_columns_and_broadcasts_catalog(spark, small_dir):
    plan = plan_of(retail.user_profile(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "product_name" not in plan


def test_date_filter_reaches_scan(spark, small_dir):
    plan = plan_of(retail.user_profile_since(spark, small_dir))
    assert "GreaterThanOrEqual(order_date" in plan


def test_broadcast_only_below_the_size_bound(spark):
    from basketry.operators.joins import bounded, estimated_bytes

    small = spark.createDataFrame([("p1", "x" * 10)], "id string, name string")
    assert estimated_bytes(small) == 1 * 8 * 2 + 2 + 10
    big = spark.range(2000).selectExpr("cast(id as string) as id", "repeat('y', 1000) as name")
    left = spark.range(10).selectExpr("cast(id as string) as id")
    assert "BroadcastHashJoin" in plan_of(left.join(bounded(small), "id"))
    joined = left.join(bounded(big, max_bytes=1_000_000), "id")
    assert "broadcast" not in joined._jdf.queryExecution().logical().toString().lower()
