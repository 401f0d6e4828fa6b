"""Comparing rows that share a bucket, and the groups that their links form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.common import saved


def comparison_cells(members: DataFrame, id_column: str, block: int) -> DataFrame:
    """Deal ``(key, id)`` rows out so that every two rows with the same key meet once in a cell.

    Keys with one row are dropped. A key with more than ``block`` rows is cut into blocks, and
    each pair of blocks is a cell of its own, so no task holds a whole hot key. Adds ``cell``
    and ``side``: rows of a cell that has two sides are compared across, others among themselves.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    own, other = F.col("own"), F.col("other")
    return (
        members.join(sizes, "key")
        .withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64(id_column), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
        .withColumn("side", (own > other).cast("int"))
        .drop("size", "blocks", "own", "other", "key")
    )


def joined(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Groups of rows, each named by its smallest row, once rows ``i`` and ``j`` are linked pairwise."""
    while len(i):
        a, b = group[i], group[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group != group[group]).any():
            group = group[group]
    return group


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id that has a link.

    ``edges`` holds two long columns. Alternates two steps until nothing changes: every id hands
    its larger neighbours, then its smaller ones, to the smallest neighbour it knows. Neighbour
    lists are never gathered; each round is written to the shared folder.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    links, before = saved(links, job), None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*").where("u > v").distinct()
        links = saved(small, job)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
