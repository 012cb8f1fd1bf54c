"""Customer profile on small hand-built tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import profiles
from basketry.sources import schemas

D = dt.date.fromisoformat


def _profile(spark, users, products, orders):
    u = spark.createDataFrame(users, schemas.USERS)
    p = spark.createDataFrame(products, schemas.PRODUCTS)
    o = spark.createDataFrame(orders, schemas.ORDER_LINES)
    return {r.user_id: r for r in profiles.user_profiles(u, p, o).collect()}


def test_clear_favorite_tie_and_idle_user(spark):
    # Made-up customers: Ines mostly buys toys, Odo's lines are split evenly, Pia buys nothing.
    users = [("u-ines", "Ines", 51, "Faro"), ("u-odo", "Odo", 38, "Gent"), ("u-pia", "Pia", 19, None)]
    products = [("kite", "Kite", "Toys", 12.5), ("ball", "Ball", "Sports", 8.0), ("yoyo", "Yo-yo", "Toys", 3.25)]
    orders = [
        ("a1", "u-ines", "kite", 2, D("2022-04-02")),
        ("a1", "u-ines", "yoyo", 4, D("2022-04-02")),
        ("a2", "u-ines", "ball", 1, D("2022-09-30")),
        ("a3", "u-odo", "ball", 3, D("2022-05-05")),
        ("a4", "u-odo", "kite", 1, D("2022-05-04")),
    ]
    got = _profile(spark, users, products, orders)
    expect = {
        "u-ines": (3, 46.0, 46.0 / 3, "Toys", D("2022-09-30")),
        "u-odo": (2, 36.5, 18.25, "Sports", D("2022-05-05")),
        "u-pia": (0, 0.0, 0.0, None, None),
    }
    for user_id, values in expect.items():
        r = got[user_id]
        assert (r.total_orders, r.total_spent, r.avg_order_value, r.favorite_category, r.last_order_date) == values
    assert (got["u-odo"].name, got["u-odo"].age, got["u-odo"].city) == ("Odo", 38, "Gent")


EDGE_USERS = [
    (name, name, 40, "Town")
    for name in [
        "orphan_line",
        "null_order_id",
        "null_price",
        "null_wins",
        "null_ties",
        "one_order",
        "twin_product",
        "refund",
    ]
]

EDGE_PRODUCTS = [
    ("a", "Plain", "A", 10.0),
    ("b", "Costly", "B", 100.0),
    ("n", "Uncategorized", None, 1.0),
    ("x", "Unpriced", "A", None),
    ("d", "Twin one", "A", 2.0),
    ("d", "Twin two", "B", 3.0),
]

EDGE_ORDERS = [
    ("1", "orphan_line", "a", 1, D("2024-01-01")),
    ("2", "orphan_line", "missing", 1, D("2024-06-01")),
    (None, "null_order_id", "a", 2, D("2024-01-02")),
    ("3", "null_price", "a", 1, D("2024-01-03")),
    ("4", "null_price", "x", 1, None),
    ("5", "null_wins", "n", 1, D("2024-01-04")),
    ("6", "null_wins", "n", 1, D("2024-01-04")),
    ("7", "null_wins", "a", 1, D("2024-01-04")),
    ("8", "null_ties", "n", 1, D("2024-01-05")),
    ("9", "null_ties", "b", 1, D("2024-01-05")),
    ("10", "one_order", "a", 1, D("2024-01-06")),
    ("10", "one_order", "a", 1, D("2024-01-06")),
    ("10", "one_order", "b", 4, D("2024-01-06")),
    ("11", "twin_product", "d", 1, D("2024-01-07")),
    ("12", "refund", "a", -1, D("2024-01-08")),
    ("13", "unknown_user", "a", 1, D("2024-01-09")),
]

EDGE_EXPECTED = {
    "orphan_line": (1, 10.0, 10.0, "A", D("2024-01-01")),
    "null_order_id": (0, 20.0, 0.0, "A", D("2024-01-02")),
    "null_price": (2, 10.0, 5.0, "A", D("2024-01-03")),
    "null_wins": (3, 12.0, 4.0, None, D("2024-01-04")),
    "null_ties": (2, 101.0, 50.5, "B", D("2024-01-05")),
    "one_order": (3, 420.0, 140.0, "A", D("2024-01-06")),
    "twin_product": (2, 5.0, 2.5, "A", D("2024-01-07")),
    "refund": (1, -10.0, -10.0, "A", D("2024-01-08")),
}


@pytest.mark.parametrize("user_id", sorted(EDGE_EXPECTED))
def test_edge_profiles(spark, user_id):
    got = _profile(spark, EDGE_USERS, EDGE_PRODUCTS, EDGE_ORDERS)
    assert "unknown_user" not in got
    r = got[user_id]
    values = (r.total_orders, r.total_spent, r.avg_order_value, r.favorite_category, r.last_order_date)
    assert values == EDGE_EXPECTED[user_id]


def test_hot_copies_are_restored_in_order(spark):
    from pyspark.sql import functions as F

    from basketry.operators import pricing, rollups

    # One made-up users row exported 25,001 times, next to two ordinary users.
    hot = spark.range(25_001).select(
        F.lit("u5").alias("user_id"), F.lit("Hot").alias("name"), F.lit(33).alias("age"), F.lit("Here").alias("city")
    )
    others = spark.createDataFrame([("u1", "A", 20, "Here"), ("u9", "B", 30, "There")], schemas.USERS)
    users = others.unionByName(hot)
    products = spark.createDataFrame([("p", "Thing", "Toys", 2.5)], schemas.PRODUCTS)
    orders = spark.createDataFrame(
        [("o1", "u5", "p", 2, D("2024-02-02")), ("o2", "u9", "p", 1, D("2024-02-03"))], schemas.ORDER_LINES
    )
    rows = profiles.user_profiles(users, products, orders).collect()
    assert len(rows) == 25_003
    assert [r.user_id for r in rows] == ["u1"] + ["u5"] * 25_001 + ["u9"]
    assert {(r.total_orders, r.total_spent) for r in rows if r.user_id == "u5"} == {(1, 5.0)}
    groups = profiles.profile_groups(users, pricing.priced_lines(orders, products))
    city = {r.city: r for r in rollups.city_profile_summary(groups).collect()}
    assert (city["Here"].users, city["Here"].buyers, city["Here"].total_orders) == (25_002, 25_001, 25_001)
    assert city["Here"].total_spent == 25_001 * 5.0
    top = rollups.top_spenders(groups, k=3).collect()
    assert [(r.rank, r.user_id) for r in top] == [(1, "u5"), (2, "u5"), (3, "u5")]


def test_spread_expansion_keeps_every_copy(spark):
    from pyspark.sql import functions as F

    groups = spark.createDataFrame([("u1", 3), ("u2", 25_001), ("u3", 1)], "user_id string, copies long")
    rows = profiles.expand_copies(groups, spread=True)
    counts = {r.user_id: r["count"] for r in rows.groupBy("user_id").count().collect()}
    assert counts == {"u1": 3, "u2": 25_001, "u3": 1}
    assert rows.select(F.spark_partition_id()).distinct().count() > 1
