"""Resharding that moves the fewest bytes: a minimum-cost flow from old shards to the capacities of new ones.

Only shard totals go to the driver, which has a few dozen to a few thousand of them. A byte that stays costs nothing
and one that moves costs 1. The flow says how many bytes each old shard sends to each new one. Rows follow it in an
order that puts large texts first, so that every cut falls between small ones and shards end up within a few bytes of
their capacity.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.llm.frames import stored, unused_name
from telelake.session import checked_broadcast

#: Largest number of moved rows whose places are sent to every task; beyond it, places and texts meet in a shuffle.
BROADCAST_PLACES = 1_000_000


def cheapest_flow(supply: dict[int, int], capacity: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard: all supply placed, no capacity exceeded, the fewest bytes moved.

    Successive shortest paths: staying is free, any move costs 1. Once each shard has kept what it can, every way from
    a surplus to free room costs 1 and no cheaper one can appear, so surpluses and free room are matched in order of size.
    """
    if sum(supply.values()) > sum(capacity.values()):
        raise ValueError("the new shards can't hold all bytes")
    flow = {(s, s): min(n, capacity[s]) for s, n in supply.items() if min(n, capacity.get(s, 0)) > 0}
    surplus = [(flow.get((s, s), 0) - n, s) for s, n in supply.items() if n > flow.get((s, s), 0)]
    room = [(flow.get((s, s), 0) - n, s) for s, n in capacity.items() if n > flow.get((s, s), 0)]
    heapq.heapify(surplus)
    heapq.heapify(room)
    while surplus:
        (have, old), (free, new) = heapq.heappop(surplus), heapq.heappop(room)
        moved = min(-have, -free)
        flow[old, new] = moved
        if -have > moved:
            heapq.heappush(surplus, (have + moved, old))
        if -free > moved:
            heapq.heappush(room, (free + moved, new))
    return flow


def even_capacities(total: int, shards: int) -> dict[int, int]:
    """Equal capacities for ``total`` bytes, up to one byte."""
    return {s: total * (s + 1) // shards - total * s // shards for s in range(shards)}


def _running(df: DataFrame, group: str, order: list, amount: F.Column, name: str) -> DataFrame:
    """Sum of ``amount`` over the earlier rows of each group, without gathering a group in one task.

    Rows are sorted over all partitions; each partition adds what the earlier ones hold of the group.
    """
    ordered = df.withColumn("amount_", amount).orderBy(group, *order).withColumn("part_", F.spark_partition_id())
    ordered = stored(ordered, "in-order")
    sums = ordered.groupBy(group, "part_").agg(F.sum("amount_").alias("sum_"))
    before = F.sum("sum_").over(Window.partitionBy(group).orderBy("part_").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(group, "part_", F.coalesce(before, F.lit(0)).alias("before_"))
    here = F.sum("amount_").over(Window.partitionBy(group, "part_").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    joined = ordered.join(F.broadcast(sums), [group, "part_"])
    return joined.withColumn(name, F.col("before_") + F.coalesce(here, F.lit(0))).drop("amount_", "part_", "before_")


def resharded(rows: DataFrame, shards: int) -> DataFrame:
    """New shard of each row: ``rows`` (id, size in bytes, old shard) with ``shard`` from 0 and ``slot``, gapless from 0.

    The new shards hold equally many bytes, up to a small row. Rows with a null old shard count as shard -1, from where
    all must move. Equal rows may change places with each other.
    """
    rows = stored(rows.withColumn("old", F.coalesce("old", F.lit(-1))), "sizes")
    supply = dict(rows.groupBy("old").agg(F.sum("size")).collect())
    flow = cheapest_flow(supply, even_capacities(sum(supply.values()), shards))
    cuts = []
    for old in supply:
        to = sorted(((new, n) for (s, new), n in flow.items() if s == old), key=lambda x: (x[0] != old, x[0]))
        ends = [0]
        for _, n in to:
            ends.append(ends[-1] + n)
        cuts += [(old, new, start, end) for (new, _), (start, end) in zip(to, pairwise(ends))]
        if to:
            cuts[-1] = (*cuts[-1][:3], 2**62)
        else:  # rows without any bytes have no flow of their own
            cuts.append((old, 0, 0, 2**62))
    cuts = rows.sparkSession.createDataFrame(cuts or [(-1, 0, 0, 0)], "old int, shard int, start_ long, end_ long")
    # Large rows are dealt to the shards' parts as if laid out evenly over them: a row belongs where its middle falls.
    placed = _running(rows, "old", [F.desc("size"), "id"], F.col("size"), "at_")
    middle = F.col("at_") + F.floor(F.col("size") / 2)
    placed = placed.join(F.broadcast(cuts), "old").filter((middle >= F.col("start_")) & (middle < F.col("end_"))).drop("start_", "end_", "at_")
    return _running(placed, "shard", ["id"], F.lit(1), "slot")


def rewritten(docs: DataFrame, plan: DataFrame, folder: str, id_col: str = "doc_id") -> list[int]:
    """Write the new files of all shards that gain or lose rows, each below the new ``folder``/shard=N; return their numbers.

    ``plan`` is what ``resharded`` returns. Shards that keep exactly their rows aren't read or written.
    """
    moved = plan.filter("old != shard")
    touched = sorted({r[0] for c in ("old", "shard") for r in moved.select(c).distinct().collect()})
    key = unused_name(docs, "id_of_plan")
    places = checked_broadcast(plan.filter(F.col("shard").isin(touched)).select(F.col("id").alias(key), "shard", "slot"), BROADCAST_PLACES)
    rows = docs.join(places, F.col(id_col).eqNullSafe(F.col(key))).drop(key)
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return touched
