"""Sharding by best-fit-decreasing bin packing.

Equal texts form one indivisible group.  Groups enter the shards from the largest to the
smallest, each the shard with the least room that still holds it.  Groups of one size are
interchangeable, so the packing runs on the counts per size, which are few however many
documents there are; Spark then deals the groups to the shards by their rank within
their size.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartpulse.llm.common import stored

SIZE_BITS = 12  # sizes are rounded up to this many leading bits: at most 4,096 per power of two


class RoomTree:
    """Bins ordered by free room, in a two-level balanced tree of small sorted leaves."""

    LEAF = 512

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]

    def add(self, room: int, bin_id: int) -> None:
        """Insert a bin; a leaf that grows too long is halved."""
        at = bisect_left(self.leaves, (room, bin_id), key=lambda leaf: leaf[-1] if leaf else (math.inf, 0))
        at = min(at, len(self.leaves) - 1)
        insort(self.leaves[at], (room, bin_id))
        if len(self.leaves[at]) > self.LEAF:
            half = self.LEAF // 2
            self.leaves[at : at + 1] = [self.leaves[at][:half], self.leaves[at][half:]]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        at = bisect_left(self.leaves, (size, -1), key=lambda leaf: leaf[-1] if leaf else (math.inf, 0))
        if at == len(self.leaves) or not self.leaves[at]:
            return None
        leaf = self.leaves[at]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if not leaf and len(self.leaves) > 1:
            del self.leaves[at]
        return found


def pack(sizes: dict[int, int], capacity: int, max_bins: int | None = None) -> list[tuple[int, int, int, int]] | None:
    """Best-fit-decreasing over ``sizes`` (size -> number of groups).

    Returns runs (size, first rank, end rank, bin): the groups of that size with those ranks
    go to that bin.  A group larger than ``capacity`` gets a bin of its own.  None if more
    than ``max_bins`` bins were needed.
    """
    tree, bins, runs = RoomTree(), 0, []
    for size in sorted(sizes, reverse=True):
        rank, count = 0, sizes[size]
        while rank < count:
            found = tree.take_tightest(size)
            if found is None:
                if bins == max_bins:
                    return None
                found, bins = (max(capacity, size), bins), bins + 1
            room, bin_id = found
            taken = min(count - rank, room // size)
            runs.append((size, rank, rank + taken, bin_id))
            rank += taken
            tree.add(room - taken * size, bin_id)
    return runs


def pack_evenly(sizes: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Pack into at most ``shards`` bins of nearly equal content.

    A group larger than an even share has a shard to itself and the others share the rest.
    The capacity starts at the even share and grows by a thousandth until all groups fit.
    """
    sizes, runs, alone = dict(sizes), [], 0
    while sizes and alone < shards - 1 and (size := max(sizes)) * (shards - alone) > sum(s * n for s, n in sizes.items()):
        sizes[size] -= 1
        runs.append((size, sizes[size], sizes[size] + 1, alone))
        alone += 1
        if not sizes[size]:
            del sizes[size]
    share = max(1, math.ceil(sum(s * n for s, n in sizes.items()) / (shards - alone)))
    capacity = max(share, *sizes, 1) if sizes else share
    while (packed := pack(sizes, capacity, shards - alone)) is None:
        capacity += max(1, share // 1000)
    return runs + [(size, first, end, alone + bin_id) for size, first, end, bin_id in packed]


def numbered(rows: DataFrame, by: str, unique: list[str], name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 among the rows with the same ``by``.

    Each value of ``by`` is numbered in many hashed parts at once, whose sizes give the
    offsets, so no value has to fit one task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("number_part", F.pmod(F.xxhash64(*unique), F.lit(parts)))
    sizes = rows.groupBy(by, "number_part").agg(F.count("*").alias("rows_here"))
    before = Window.partitionBy(by).orderBy("number_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(by, "number_part", F.coalesce(F.sum("rows_here").over(before), F.lit(0)).alias("offset"))
    here = F.row_number().over(Window.partitionBy(by, "number_part").orderBy(*unique))
    joined = rows.withColumn("here", here).join(offsets, [by, "number_part"])
    return joined.withColumn(name, F.col("offset") + F.col("here") - 1).drop("number_part", "here", "offset")


def _rounded(size: Column) -> Column:
    step = F.pow(F.lit(2), F.greatest(F.floor(F.log2(size)) - (SIZE_BITS - 1), F.lit(0))).cast("long")
    return (F.ceil(size / step) * step).cast("long")


def assign_shards(docs: DataFrame, shards: int = 8, capacity: int | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    Size is the text's UTF-8 bytes plus 1; a null text has none and is grouped with empty
    ones.  Equal texts share a shard.  With ``capacity`` the number of shards is whatever
    best-fit-decreasing needs for that many bytes each, otherwise ``shards`` shards are
    filled evenly.  ``slot`` numbers the rows of a shard from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")),
        "shards",
    )
    same = ["text_hash", "text_crc32", "size"]
    groups = stored(rows.groupBy(*same).count().select(*same, _rounded(F.col("size") * F.col("count")).alias("group_size")), "shards")
    sizes = {r.group_size: r["count"] for r in groups.groupBy("group_size").count().collect()}
    runs = pack(sizes, capacity) if capacity else pack_evenly(sizes, shards)
    placed = docs.sparkSession.createDataFrame(runs, "group_size long, first long, end long, shard int")
    ranked = numbered(groups, "group_size", same, "rank")
    homes = ranked.join(placed, "group_size").where("rank >= first and rank < end").select(*same, "shard")
    dealt = stored(rows.join(homes, same).select("doc_id", "size", "text_crc32", "shard"), "shards")
    return numbered(dealt, "shard", ["doc_id", "text_crc32"], "slot")
