"""Minimax contiguous sharding: shards near equal in size that never part equal texts.

Groups of equal texts stand in a fixed order, by hash. The shards are runs of this order, cut so
that the largest shard is as small as possible: a binary search over the capacity, where one
greedy walk over running totals tells whether a capacity is enough.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import shared_dir

#: Groups are summed up in so many cells of the order, which are then the smallest parts to move.
#: It bounds what the driver reads, and a shard's excess to a cell in 65,536 or the largest group.
CELLS = 1 << 16
#: Rows of a cell are numbered in parts of about this share of all rows, so that one group of copies is spread.
PARTS = 1 << 13

OWN = ("_cell", "_part", "_parts", "_before", "_inside")


def cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """First cell of each shard but the first, for the smallest possible largest shard.

    Within that capacity each shard ends as near as possible to an even share of what is left.
    """
    totals = [0, *accumulate(sizes)]

    def walk(capacity: int) -> list[int]:
        ends = [0]
        for _ in range(shards):
            ends.append(bisect_right(totals, totals[ends[-1]] + capacity) - 1)
        return ends

    low, high = max([0, *sizes, -(-totals[-1] // shards)]), totals[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if walk(middle)[-1] == len(sizes) else (middle + 1, high)
    # Where the last shards have to begin so that what follows fits.
    latest = [len(sizes)]
    for _ in range(shards):
        latest.append(bisect_left(totals, totals[latest[-1]] - low))
    ends = [0]
    for left in range(shards, 1, -1):
        first = totals[ends[-1]]
        even = first + (totals[-1] - first) / left
        end = bisect_left(totals, even)
        if end > 0 and even - totals[end - 1] < totals[end] - even:
            end -= 1
        filled = min(bisect_right(totals, first), len(sizes))  # no shard is empty while there are cells left
        ends.append(max(latest[left - 1], min(max(end, filled), bisect_right(totals, first + low) - 1)))
    return ends[1:]


def shard(docs: DataFrame, group: Column, size: Column, shards: int) -> DataFrame:
    """``docs`` with the columns shard, from 0, and slot, gapless from 0 in each shard.

    ``docs`` has doc_id. Rows that are equal in ``group`` share a shard; a null group is a group. A
    null size counts as 0. Slots follow the order of the groups, and repeated rows get slots of
    their own. Existing columns shard and slot are replaced. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("shard", "slot", *OWN).withColumn("_cell", F.pmod(F.xxhash64(group), F.lit(CELLS)).cast("int"))
    cells = (docs.groupBy("_cell").agg(F.sum(F.coalesce(size, F.lit(0))).cast("long").alias("size"), F.count("*").alias("rows"))
             .checkpoint())
    sizes = [0] * CELLS
    total = 0
    for cell in cells.collect():  # a row for each cell at most
        sizes[cell["_cell"]] = cell["size"]
        total += cell["rows"]
    number = sum((F.when(F.col("_cell") >= first, 1).otherwise(0) for first in cuts(sizes, shards)), F.lit(0))
    preceding = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    plan = F.broadcast(cells.withColumn("shard", number)
                       .withColumn("_before", F.coalesce(F.sum("rows").over(preceding), F.lit(0)))
                       .withColumn("_parts", F.ceil(F.col("rows") / max(1, total // PARTS)))
                       .drop("size", "rows"))
    docs = docs.join(plan, "_cell").withColumn("_part", F.pmod(F.xxhash64("doc_id"), "_parts").cast("int"))
    # Of the order of PARTS rows: only cells with several parts need their sums.
    inner = Window.partitionBy("_cell").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = F.broadcast(docs.where("_parts > 1").groupBy("_cell", "_part").count()
                        .select("_cell", "_part", F.coalesce(F.sum("count").over(inner), F.lit(0)).alias("_inside")))
    within = F.row_number().over(Window.partitionBy("_cell", "_part").orderBy("doc_id")) - 1
    return (docs.withColumn("slot", within).join(parts, ["_cell", "_part"], "left")
            .withColumn("slot", F.col("slot") + F.col("_before") + F.coalesce("_inside", F.lit(0)))
            .drop(*OWN))
