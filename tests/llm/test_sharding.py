"""Shard moves: cheapest flows against all possible ones, and whole, even and gapless shards."""

import os
from glob import glob
from itertools import product

import pytest

from basketry.llm.queries import sharded_documents
from basketry.llm.sharding import cheapest_flow, reshard, rewrite_shards
from basketry.sources.storage import shared_root


def least_cost(sizes, capacities, costs):
    """The cost of the best way to send every unit, by trying all."""
    units = [i for i, size in enumerate(sizes) for _ in range(size)]
    ways = product(range(len(capacities)), repeat=len(units))
    return min(
        sum(costs[i][j] for i, j in zip(units, way)) for way in ways if all(way.count(j) <= c for j, c in enumerate(capacities))
    )


@pytest.mark.parametrize(
    ("sizes", "capacities", "costs"),
    [
        ([3, 1], [2, 2], [[0, 1], [1, 0]]),
        ([2, 2, 1], [1, 2, 3], [[0, 4, 1], [2, 0, 3], [1, 1, 5]]),
        ([4, 1], [1, 3, 1], [[1, 2, 9], [1, 5, 3]]),
        ([0, 5], [5, 0], [[0, 1], [1, 0]]),
    ],
)
def test_flow_is_the_cheapest(sizes, capacities, costs):
    flow = cheapest_flow(sizes, capacities, costs)
    assert [sum(a for (i, _), a in flow.items() if i == k) for k in range(len(sizes))] == sizes
    assert all(sum(a for (_, j), a in flow.items() if j == k) <= c for k, c in enumerate(capacities))
    assert sum(costs[i][j] * a for (i, j), a in flow.items()) == least_cost(sizes, capacities, costs)


def test_flow_needs_room():
    with pytest.raises(ValueError, match="don't fit"):
        cheapest_flow([5], [4])


@pytest.mark.parametrize(("folder", "slack"), [("sf0.01", 0.03), ("sf0.1", 0.005)])
def test_documents_move_to_even_shards(spark, data_root, folder, slack):
    rows = sharded_documents(spark, os.path.join(data_root, folder)).collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    sizes, slots = [0] * 24, [[] for _ in range(24)]
    for r in rows:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    largest = max(r["size"] for r in rows)
    assert max(sizes) - min(sizes) <= max(slack * sum(sizes) / 24, largest / 2)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    moved = sum(r["size"] for r in rows if r.shard != r.old_shard)
    assert moved <= (1 / 3 + 0.08) * sum(sizes)


def test_changed_shards_are_written_with_their_documents(spark, data_root):
    def folders():
        return set(glob(f"{shared_root(spark)}/basketry/shards-*"))

    before, data_dir = folders(), os.path.join(data_root, "sf0.01")
    rows = sharded_documents(spark, data_dir).collect()
    (folder,) = folders() - before
    written = spark.read.parquet(folder).select("doc_id", "text", "new_shard", "slot").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    assert {r.doc_id: r.text for r in written} == texts
    assert {(r.doc_id, r.new_shard, r.slot) for r in written} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_odd_rows_and_rewritten_files(spark, tmp_path):
    rows = [(i % 40 or None, 10, i % 3) for i in range(400)]
    rows = spark.createDataFrame(rows, "key int, size long, old int")
    moved = reshard(rows, "key", "size", "old", 3, [1400, 1300, 1300])
    changed = rewrite_shards(moved, "old", str(tmp_path / "new"))
    assert moved.count() == 400
    assert {os.path.basename(p) for p in (tmp_path / "new").glob("new_shard=*")} == {f"new_shard={i}" for i in changed}
    assert reshard(rows.limit(0), "key", "size", "old", 3).count() == 0


def test_rows_without_shard_or_size_are_placed_and_written(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else 10, None if i % 5 == 0 else i % 3) for i in range(300)]
    moved = reshard(spark.createDataFrame(rows, "key int, size long, old int"), "key", "size", "old", 3)
    assert sorted(r.key for r in moved.collect()) == list(range(300))
    changed = rewrite_shards(moved, "old", str(tmp_path / "new"))
    assert {r.new_shard for r in moved.filter("old is null").collect()} <= set(changed)
    assert reshard(spark.createDataFrame([(1, None, None)], "key int, size long, old int"), "key", "size", "old", 2).count() == 1


def test_documents_without_an_id_have_a_shard(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sharded_documents(spark, str(tmp_path)).filter("shard between 0 and 23").count() == odd_docs.count()
