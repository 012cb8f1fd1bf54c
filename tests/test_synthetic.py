"""Synthetic generators: exact reproduction in DuckDB, domains, partition independence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.operators import synthetic
from basketry.plans import synthetic as jobs
from basketry.plans import synthetic_sql

from .conftest import duck_rows, rows_of

CASES = [
    (jobs.synthetic_users, synthetic_sql.SYNTHETIC_USERS),
    (jobs.synthetic_products, synthetic_sql.SYNTHETIC_PRODUCTS),
    (jobs.synthetic_orders, synthetic_sql.SYNTHETIC_ORDERS),
    (jobs.synthetic_orders_for_tables, synthetic_sql.SYNTHETIC_ORDERS_FOR_500),
    (jobs.synthetic_retail_dataset, synthetic_sql.SYNTHETIC_RETAIL_DATASET),
    (jobs.synthetic_user_profile, synthetic_sql.SYNTHETIC_USER_PROFILE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_duckdb(spark, small_dir, job, sql):
    assert rows_of(job(spark, small_dir)) == duck_rows(sql, small_dir)


def test_partitioning_does_not_change_rows(spark):
    for make in (
        lambda parts: synthetic.users(spark, 1500, seed=7, partitions=parts),
        lambda parts: synthetic.products(spark, 900, seed=7, partitions=parts),
        lambda parts: synthetic.orders(spark, 2000, 70, 30, seed=7, partitions=parts),
    ):
        one, many = make(1), make(7)
        assert one.rdd.getNumPartitions() == 1 and many.rdd.getNumPartitions() == 7
        assert sorted(one.collect()) == sorted(many.collect())


def test_domains_and_padding(spark):
    users = synthetic.users(spark, 1200, seed=3)
    rows = {r.user_id: r for r in users.collect()}
    assert "user001" in rows and "user1000" in rows and "user050" in rows
    assert rows["user1000"].name == "User 1000"
    assert all(18 <= r.age <= 70 for r in rows.values())
    assert {r.city for r in rows.values()} == set(synthetic.CITIES)
    products = synthetic.products(spark, 3000, seed=3).collect()
    assert all(5.0 <= p.price <= 500.0 for p in products)
    assert {p.category for p in products} == set(synthetic.CATEGORIES)
    assert any(not p.product_name.startswith(p.category) for p in products)
    orders = synthetic.orders(spark, 20000, 50, 100, seed=3)
    stats = orders.agg(F.min("order_date"), F.max("order_date"), F.min("quantity"), F.max("quantity")).first()
    assert stats[0] == dt.date(2022, 1, 1) and stats[1] == dt.date(2023, 12, 30)
    assert (stats[2], stats[3]) == (1, 5)


def test_other_seeds_differ(spark):
    a = synthetic.users(spark, 50, seed=1).collect()
    b = synthetic.users(spark, 50, seed=2).collect()
    assert [r.user_id for r in a] == [r.user_id for r in b]
    assert [(r.age, r.city) for r in a] != [(r.age, r.city) for r in b]


def test_orders_for_tables_use_only_existing_ids(spark, odd_dir):
    lines = jobs.synthetic_orders_for_tables(spark, odd_dir, n=3000)
    users = spark.read.parquet(f"{odd_dir}/users.parquet")
    products = spark.read.parquet(f"{odd_dir}/products.parquet")
    assert lines.count() == 3000
    assert lines.join(users, "user_id", "left_anti").count() == 0
    assert lines.join(products, "product_id", "left_anti").count() == 0


def test_profile_laws(spark):
    profile = jobs.synthetic_user_profile(spark, "", n_users=40, n_products=25, n_orders=700, seed=5)
    rows = profile.collect()
    assert [r.user_id for r in rows] == sorted(r.user_id for r in rows) and len(rows) == 40
    assert sum(r.total_orders for r in rows) == 700
    assert all(r.last_order_date is None or dt.date(2022, 1, 1) <= r.last_order_date <= dt.date(2023, 12, 30) for r in rows)
