"""Segmentation: every profile gets one segment, and well separated groups are recovered."""

from __future__ import annotations

import pytest

from basketry.operators.segments import customer_segments
from basketry.plans import retail


def test_every_profile_gets_a_segment(spark, small_dir):
    got = retail.customer_segments(spark, small_dir, k=4)
    rows = got.collect()
    assert len(rows) == retail.user_profile(spark, small_dir).count()
    assert {r.segment for r in rows} <= {0, 1, 2, 3}


def test_separated_groups_are_recovered(spark):
    # Made-up customers in three clearly different spending groups.
    rows = []
    for i in range(60):
        rows.append((f"low{i}", 1, 5.0 + i % 3, 5.0))
        rows.append((f"mid{i}", 10, 500.0 + i % 7, 50.0))
        rows.append((f"top{i}", 200, 90000.0 + i, 450.0))
    profiles = spark.createDataFrame(rows, "user_id string, total_orders long, total_spent double, avg_order_value double")
    got = {r.user_id: r.segment for r in customer_segments(profiles, k=3).collect()}
    assert {got[f"low{i}"] for i in range(60)} == {0}
    assert {got[f"mid{i}"] for i in range(60)} == {1}
    assert {got[f"top{i}"] for i in range(60)} == {2}


def test_weights_equal_repeated_rows(spark):
    # Made-up customers: two groups, one of them given as weighted rows.
    rows = [(f"a{i}", 1, 10.0 + i, 10.0, 3) for i in range(20)] + [(f"b{i}", 50, 9000.0 + i, 180.0, 1) for i in range(20)]
    weighted = spark.createDataFrame(
        rows, "user_id string, total_orders long, total_spent double, avg_order_value double, copies long"
    )
    got = customer_segments(weighted, k=2, weight="copies").collect()
    assert len(got) == 20 * 3 + 20
    assert {r.segment for r in got if r.user_id.startswith("a")} == {0}
    assert {r.segment for r in got if r.user_id.startswith("b")} == {1}


def test_too_few_iterations_are_reported(spark):
    rows = [(f"u{i}", i % 17, float(i * i % 991), float(i % 31)) for i in range(300)]
    profiles = spark.createDataFrame(rows, "user_id string, total_orders long, total_spent double, avg_order_value double")
    with pytest.raises(RuntimeError, match="still move after 1 "):
        customer_segments(profiles, max_iter=1)
