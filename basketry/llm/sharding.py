"""Move a sharded table to other shard sizes with as few bytes as possible on the way.

The old sizes and the new capacities make a flow problem over the shards: a byte that
stays costs nothing, one that moves costs its distance. The cheapest flow says how much
goes from where to where. Rows are then moved in blocks, and only the files of shards that
gave or took blocks are written anew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that each old shard is cut into, the units that are moved. The plan is made on the
#: driver from one number for each block.
BLOCKS_PER_SHARD = 256


def cheapest_flow(
    sizes: Sequence[int], capacities: Sequence[int], costs: Sequence[Sequence[int]] | None = None
) -> dict[tuple[int, int], int]:
    """How much each old shard sends to each new one, at the least total cost.

    ``costs[old][new]`` is the price of a byte, by default 0 where it stays and 1 elsewhere.
    The capacities must hold all of ``sizes``. Sends along the cheapest open path until
    nothing is left, taking back earlier amounts where that makes a path cheaper.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError(f"{sum(sizes)} bytes don't fit into {sum(capacities)}")
    olds, news = range(len(sizes)), range(len(capacities))
    price = {(i, j): costs[i][j] if costs else int(i != j) for i in olds for j in news}
    flow = dict.fromkeys(price, 0)
    left, room = list(sizes), list(capacities)
    while any(left):
        # Cheapest ways from the shards with bytes left to every new shard (Bellman-Ford).
        reach_old = {i: 0 for i in olds if left[i]}
        reach_new: dict[int, int] = {}
        came: dict[int, int] = {}
        back: dict[int, int] = {}
        changed = True
        while changed:
            changed = False
            for (i, j), cost in price.items():
                if i in reach_old and reach_old[i] + cost < reach_new.get(j, float("inf")):
                    reach_new[j], came[j], changed = reach_old[i] + cost, i, True
            for (i, j), amount in flow.items():
                if amount and j in reach_new and reach_new[j] - price[i, j] < reach_old.get(i, float("inf")):
                    reach_old[i], back[i], changed = reach_new[j] - price[i, j], j, True
        end = min((j for j in reach_new if room[j]), key=reach_new.__getitem__)
        path, j = [], end
        while True:
            i = came[j]
            path.append((i, j, 1))
            if i not in back:
                break
            j = back[i]
            path.append((i, j, -1))
        amount = min(left[i], room[end], *(flow[a, b] for a, b, way in path if way < 0))
        for a, b, way in path:
            flow[a, b] += way * amount
        left[i] -= amount
        room[end] -= amount
    return {pair: amount for pair, amount in flow.items() if amount}


def place_blocks(blocks: dict[tuple[int, int], int], capacities: Sequence[int], costs: Sequence[Sequence[int]] | None = None) -> dict[tuple[int, int], int]:
    """The new shard of every block ``(old shard, number)``, given the blocks' sizes.

    Follows the cheapest flow as closely as whole blocks can, largest first. What a block
    goes over its share is made good by the next ones, and by single blocks at the end.
    """
    by_old = defaultdict(list)
    for block, size in blocks.items():
        by_old[block[0]].append((size, block))
    sizes = [sum(size for size, _ in by_old[i]) for i in range(max(by_old, default=-1) + 1)]
    share = defaultdict(dict)
    for (i, j), amount in cheapest_flow(sizes, capacities, costs).items():
        share[i][j] = amount
    placed, carried, full = {}, defaultdict(int), [0] * len(capacities)
    for i, own in sorted(by_old.items()):
        open_ = {j: amount + carried.pop(j, 0) for j, amount in share[i].items()} or {min(range(len(full)), key=full.__getitem__): 0}
        for size, block in sorted(own, reverse=True):
            j = max(open_, key=open_.__getitem__)
            placed[block] = j
            open_[j] -= size
            full[j] += size
        for j, rest in open_.items():
            carried[j] += rest

    inside = defaultdict(dict)
    for block, j in placed.items():
        inside[j][block] = blocks[block]
    over = [full[j] - capacities[j] for j in range(len(capacities))]
    for _ in range(len(blocks)):
        high, low = max(range(len(over)), key=over.__getitem__), min(range(len(over)), key=over.__getitem__)
        gap = over[high] - over[low]
        size, block = min(((abs(2 * size - gap), block) for block, size in inside[high].items()), default=(gap, None))
        if size >= gap:
            break
        size = inside[high].pop(block)
        inside[low][block], placed[block] = size, low
        over[high] -= size
        over[low] += size
    return placed


def even_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def reshard(
    rows: DataFrame,
    key: str,
    size: str,
    old_shard: str,
    shards: int,
    capacities: Sequence[int] | None = None,
    costs: Sequence[Sequence[int]] | None = None,
) -> DataFrame:
    """Add ``new_shard`` (0 to ``shards`` - 1) and ``slot``, the row's number in it, from 0 without gaps.

    ``old_shard`` numbers the present shards from 0. Without ``capacities``, the new shards
    get nearly equal bytes. Rows with equal keys move together. Rows without an old shard
    are placed as if they came from shard 0, and a null size counts as 0. ``rows`` is read
    twice.
    """
    block = F.pmod(F.xxhash64(key), F.lit(BLOCKS_PER_SHARD)).cast("int")
    rows = rows.withColumns({"_from": F.coalesce(F.col(old_shard), F.lit(0)), "_block": block})
    bytes_ = F.coalesce(F.sum(size), F.lit(0)).alias("size")
    stats = rows.groupBy(F.col("_from").alias("old"), "_block").agg(bytes_, F.count("*").alias("n")).collect()
    sizes = {(r.old, r["_block"]): r["size"] for r in stats}
    placed = place_blocks(sizes, capacities or even_capacities(sum(sizes.values()), shards), costs)
    counts = {(r.old, r["_block"]): r.n for r in stats}
    before, plan = [0] * shards, []
    for block, shard in sorted(placed.items()):
        plan.append((*block, shard, before[shard]))
        before[shard] += counts[block]
    plan = rows.sparkSession.createDataFrame(plan, "_old int, _number int, new_shard int, _before long")
    number = F.row_number().over(Window.partitionBy("_from", "_block").orderBy(key, size))
    moved = rows.withColumn("_row", number).drop("new_shard", "slot").join(
        F.broadcast(plan), (F.col("_from") == F.col("_old")) & (F.col("_block") == F.col("_number"))
    )
    slot = F.col("_before") + F.col("_row") - 1
    return moved.withColumn("slot", slot).drop("_from", "_block", "_old", "_number", "_row", "_before")


def rewrite_shards(moved: DataFrame, old_shard: str, folder: str) -> list[int]:
    """Write the shards whose rows changed to ``folder``, one ``new_shard=<n>`` folder each, and name them.

    ``moved`` comes from ``reshard``. All other shards keep their files. A row without an old
    shard is new to the one it goes to. ``moved`` is read twice.
    """
    out = moved.filter(~F.col(old_shard).eqNullSafe(F.col("new_shard"))).select(F.explode(F.array(old_shard, "new_shard")).alias("s"))
    changed = sorted(r.s for r in out.dropna().distinct().collect())
    moved.filter(F.col("new_shard").isin(changed)).write.partitionBy("new_shard").parquet(folder)
    return changed
