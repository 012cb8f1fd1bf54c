"""Recommendations: what holds for every row, how often they come true, and whether they follow taste."""

from __future__ import annotations

import datetime as dt

import pytest
from basketry.plans import retail
from basketry.sources import tables

SINCE = dt.date(2023, 7, 1)


def earlier_and_later(spark, data_dir):
    """Products of every buyer before and from ``SINCE`` on, lines of both by product, and the catalog."""
    before, after, lines = {}, set(), {}
    for r in tables.read_order_lines(spark, data_dir).dropna(subset=["user_id", "product_id", "order_date"]).collect():
        if r.order_date < SINCE:
            before.setdefault(r.user_id, set()).add(r.product_id)
            lines[r.product_id] = lines.get(r.product_id, 0) + 1
        else:
            after.add((r.user_id, r.product_id))
    catalog = {r.product_id for r in tables.read_products(spark, data_dir).dropna(subset=["product_id"]).collect()}
    return before, after, sorted(catalog, key=lambda p: (-lines.get(p, 0), p))


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_new_products_that_come_true(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    before, after, best = earlier_and_later(spark, data_dir)
    found = {}
    for r in retail.product_recommendations(spark, data_dir).orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append((r["rank"], r.product_id))
    popular = {user: [p for p in best if p not in had][:10] for user, had in before.items()}
    for user, expected in popular.items():
        ranks, ids = zip(*found.pop(user)) if expected else ((), ())
        assert ranks == tuple(range(1, len(expected) + 1))
        assert len(set(ids)) == len(ids) and not set(ids) & before[user] and set(ids) <= set(best)
        popular[user] = (ids, expected)
    assert not found
    hits = [sum((user, p) in after for user, lists in popular.items() for p in lists[i]) for i in (0, 1)]
    assert hits[0] >= 0.9 * hits[1]
