"""Retail jobs against independent DuckDB statements on the shipped and the odd tables."""

from __future__ import annotations

import pytest

from basketry.operators import quality, rollups
from basketry.plans import retail, retail_sql
from basketry.sources import tables

from .conftest import duck_rows, rows_of

CASES = [
    (retail.user_profile, retail_sql.USER_PROFILE),
    (retail.user_profile_sql, retail_sql.USER_PROFILE),
    (retail.user_profile_since, retail_sql.USER_PROFILE_SINCE_2023_07_01),
    (retail.user_profile_shared, retail_sql.SHARED_STAR_PROFILE),
    (retail.priced_order_lines, retail_sql.PRICED_ORDER_LINES),
    (retail.user_order_totals, retail_sql.USER_ORDER_TOTALS),
    (retail.user_category_counts, retail_sql.USER_CATEGORY_COUNTS),
    (retail.user_category_share, retail_sql.USER_CATEGORY_SHARE),
    (retail.user_favorite_category, retail_sql.USER_FAVORITE_CATEGORY),
    (retail.user_top_categories, retail_sql.USER_TOP_3_CATEGORIES),
    (retail.category_revenue, retail_sql.CATEGORY_REVENUE),
    (retail.monthly_revenue, retail_sql.MONTHLY_REVENUE),
    (retail.city_profile_summary, retail_sql.CITY_PROFILE_SUMMARY),
    (retail.favorite_category_distribution, retail_sql.FAVORITE_CATEGORY_DISTRIBUTION),
    (retail.top_spenders, retail_sql.TOP_100_SPENDERS),
    (retail.order_lines_quality_report, retail_sql.ORDER_LINES_QUALITY_REPORT),
    (retail.dimension_key_check, retail_sql.DIMENSION_KEY_CHECK),
    (retail.orphan_order_lines, retail_sql.ORPHAN_ORDER_LINES),
    (retail.category_revenue_by_month, retail_sql.CATEGORY_REVENUE_BY_MONTH),
    (retail.cohort_retention, retail_sql.COHORT_RETENTION),
    (retail.products_bought_together, retail_sql.PRODUCTS_BOUGHT_TOGETHER),
    (retail.user_history, retail_sql.USER_HISTORY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(job(spark, data_dir)) == duck_rows(sql, data_dir)


def test_profile_is_sorted_with_nulls_first(spark, odd_dir):
    ids = [r.user_id for r in retail.user_profile(spark, odd_dir).select("user_id").collect()]
    assert ids[0] is None
    rest = [i for i in ids if i is not None]
    assert rest == sorted(rest)


def test_preview_is_the_first_twenty(spark, small_dir):
    full = retail.user_profile(spark, small_dir).collect()[:20]
    assert retail.user_profile_preview(spark, small_dir).collect() == full


def test_sql_statement_returns_the_same_order(spark, odd_dir):
    assert retail.user_profile_sql(spark, odd_dir).collect() == retail.user_profile(spark, odd_dir).collect()


def test_spend_quantiles_are_within_rank_error(spark, odd_dir):
    import bisect

    spends = sorted(
        r.total_spent
        for r in retail.user_profile(spark, odd_dir).collect()
        if r.last_order_date is not None
    )
    n = len(spends)
    got = sorted((r.percentile, r.total_spent) for r in retail.approx_spend_quantiles(spark, odd_dir).collect())
    assert [p for p, _ in got] == [0.5, 0.9, 0.99]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for p, value in got:
        low, high = bisect.bisect_left(spends, value), bisect.bisect_right(spends, value)
        assert low - 0.01 * n <= p * n <= high + 0.01 * n


def test_estimated_buyers_are_within_five_percent(spark, medium_dir):
    exact = {r.category: r.buyers for r in retail.category_revenue(spark, medium_dir).collect()}
    rows = retail.approx_buyers_per_category(spark, medium_dir)
    estimate = {r[0]: r[1] for r in rows.select("category", rows.columns[1]).collect()}
    assert set(estimate) <= set(exact)
    assert all(abs(estimate[c] - exact[c]) <= 0.05 * exact[c] for c in estimate)


def test_large_orders_are_paired_in_parts(spark, small_dir):
    lines = spark.range(60).selectExpr("'large' AS order_id", "concat('p', id) AS product_id")
    lines = lines.unionByName(tables.read_order_lines(spark, small_dir).select("order_id", "product_id"))
    in_parts = rows_of(rollups.products_bought_together(lines, part=7))
    assert in_parts == rows_of(rollups.products_bought_together(lines))
    assert sum(row[0].startswith("p") and not row[0].startswith("prod") for row in in_parts) == 60 * 59 // 2


def test_unknown_ids_are_found_without_sorting_the_lines(spark, odd_dir, monkeypatch):
    found = []
    monkeypatch.setattr(quality, "cut_lineage", lambda df: found.append(df) or df)
    lines = tables.read_order_lines(spark, odd_dir)
    quality.orphan_order_lines(lines, tables.read_users(spark, odd_dir), tables.read_products(spark, odd_dir))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in found]
    assert len(plans) == 2 and not any("Join" in plan or "Sort" in plan for plan in plans)


@pytest.mark.parametrize("passes", [1, 3, 4])
def test_repeated_rows_are_counted_in_any_number_of_passes(spark, odd_dir, passes):
    lines = tables.read_order_lines(spark, odd_dir)
    assert quality.repeated_rows(lines, passes).first()["rows"] == lines.count() - lines.distinct().count()
