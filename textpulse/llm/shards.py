"""Even shards by best-fit-decreasing bin packing.

Equal texts form groups that stay together. Sorted by size, each group enters the shard with the
least remaining room that still holds it; a balanced tree orders the shards by their room. For a
given number of shards the smallest capacity that suffices is found by bisection.

Only a bounded number of items is packed: the rarer large groups one by one, the rest
in bundles by hash, whose number follows the number of shards. A group larger than a shard cannot stay whole; it is
dealt out in pieces.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textpulse.llm.common import saved

# At least so many bundles, and more for many shards.
BUNDLES, BUNDLES_PER_SHARD = 4096, 100
PIECES_PER_SHARD = 8
# Rows of a shard are numbered in this many parts if no order is asked for.
SECTIONS = 256
ROW_BYTES = 16


class RoomTree:
    """Shards by remaining room: a search tree kept balanced by random priorities (a treap)."""

    def __init__(self):
        self.root, self.random = None, random.Random(5)

    def add(self, key: tuple[int, int]) -> None:
        low, high = self._split(self.root, key)
        self.root = self._merge(self._merge(low, [key, self.random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least (room, shard) with room for ``size``."""
        path, best, node = [], None, self.root
        while node:
            if node[0][0] >= size:
                best, at = node, list(path)
                path.append((node, 2))
                node = node[2]
            else:
                path.append((node, 3))
                node = node[3]
        if not best:
            return None
        rest = self._merge(best[2], best[3])
        if at:
            at[-1][0][at[-1][1]] = rest
        else:
            self.root = rest
        return best[0]

    def _split(self, node, key):
        if not node:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _merge(self, low, high):
        if not low or not high:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high


def pack(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Best-fit-decreasing shard of each item; opens a shard when none has room.

    None if that would take more than ``most`` shards or an item exceeds the capacity.
    """
    if sizes and max(sizes) > capacity:
        return None
    tree, shards, opened = RoomTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, shard = tree.take_tightest(sizes[i]) or (capacity, opened)
        if shard == opened:
            opened += 1
            if most is not None and opened > most:
                return None
        shards[i] = shard
        tree.add((room - sizes[i], shard))
    return shards


def pack_evenly(sizes: list[int], shards: int, steps: int = 14) -> list[int]:
    """Pack into a fixed number of shards at the smallest capacity found by bisection."""
    low = max([1, math.ceil(sum(sizes) / shards), *sizes])
    high = low + max([0, *sizes])  # enough for best fit: every closed shard is filled beyond the mean
    best = pack(sizes, high, shards)
    while best is None:
        high *= 2
        best = pack(sizes, high, shards)
    for _ in range(steps):
        if high - low <= low // 100_000:
            break
        middle = (low + high) // 2
        tried = pack(sizes, middle, shards)
        low, high, best = (low, middle, tried) if tried else (middle + 1, high, best)
    return best


def shard_documents(docs: DataFrame, shards: int, order: str | None = None) -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and a fixed cost of a row), ``text_crc32``, ``shard``
    and ``slot`` (0, 1, ... within the shard). NULL texts count as empty; repeated rows are placed each.
    Slots follow the column ``order`` if one is named.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    ordered = [F.col(order).alias("order")] if order else []
    rows = saved(docs.select("doc_id", *ordered, (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "shards")
    section, ties = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SECTIONS)).cast("int"), ["doc_id", "size", "text_crc32"]
    if order:  # sections are ranges of the order, stored because a range's limits come from a sample
        rows = saved(rows.repartitionByRange("order").withColumn("section", F.spark_partition_id()), "shards")
        section, ties = F.col("section"), ["order", *ties]
    bundles = max(BUNDLES, BUNDLES_PER_SHARD * shards)
    total = rows.agg(F.sum("size")).first()[0] or 0
    group = ["text_hash", "text_crc32", "size"]
    large = rows.groupBy(*group).agg((F.count("*") * F.col("size")).alias("whole")).where(F.col("whole") * bundles > total).orderBy(*group).collect()
    piece = max(1, total // (shards * PIECES_PER_SHARD))
    listed = [(*(r[c] for c in group), -(n + 1) * 2**20, math.ceil(r["whole"] / piece) if r["whole"] * shards > total else 1) for n, r in enumerate(large)]
    known = spark.createDataFrame(listed, "text_hash long, text_crc32 long, size long, base long, pieces int")
    item = F.coalesce(F.col("base") - F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.pmod("text_hash", F.lit(bundles)))
    rows = rows.join(F.broadcast(known), group, "left").select(*ties, item.alias("item"), section.alias("section"))

    items = rows.groupBy("item").agg(F.sum("size").alias("size")).orderBy("item").collect()
    placed = spark.createDataFrame(list(zip([r["item"] for r in items], pack_evenly([r["size"] for r in items], shards))), "item long, shard int")
    rows = rows.join(F.broadcast(placed), "item")
    before = Window.partitionBy("shard").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = rows.groupBy("shard", "section").agg(F.count("*").alias("n")).select("shard", "section", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    nth = F.row_number().over(Window.partitionBy("shard", "section").orderBy(*ties))
    return rows.withColumn("nth", nth).join(F.broadcast(sections), ["shard", "section"]).select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("nth") - 1).alias("slot"))
