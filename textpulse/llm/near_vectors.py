"""Near-duplicate embeddings: sign hashes in several tables, exact cosine, connected groups.

A vector's hash in a table is the side of each of some random hyperplanes on which it lies.
Vectors with equal hashes in any table are compared exactly. Larger labels get longer hashes, so
that buckets stay small, and more tables, so that a pair at the threshold still misses all of them
with a probability of at most ``MISS``. Equal vectors count as one with a weight, and each pair
counts in the first table where it meets, so links are exact without listing the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.common import group_bounds, saved, whole_groups
from textpulse.llm.linking import comparison_cells, connected_components, joined

COSINE = 0.93
MISS, SEED = 1e-5, 11
LEAST_BITS, BUCKET = 14, 64  # hashes get longer once a bucket would hold more unrelated vectors than this
# A task compares up to BLOCK vectors of a bucket, PAIRS_AT_ONCE pairs at a time.
BLOCK, PAIRS_AT_ONCE = 16_384, 250_000


def hash_shape(rows: int, cosine: float) -> tuple[int, int]:
    """Bits of a hash and number of tables for labels of up to ``rows`` vectors."""
    bits = max(LEAST_BITS, math.ceil(math.log2(max(rows, 1) / BUCKET)))
    agree = min(0.9, (1 - math.acos(min(cosine, 1.0)) / math.pi) ** bits)
    return bits, math.ceil(math.log(MISS) / math.log1p(-agree))


def sign_hashes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One hash of ``bits`` bits per table for each row."""
    planes = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (sides @ (1 << np.arange(bits))).astype(np.uint32)


def _with_hashes(nodes: DataFrame, bits: int, tables: int) -> DataFrame:
    """Adds the tables' hashes as bytes."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            sizes = np.diff(vectors.offsets.to_numpy())
            flat, ends = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.cumsum(sizes)
            out = np.zeros((len(sizes), tables), np.uint32)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                out[rows] = sign_hashes(flat[(ends[rows] - size)[:, None] + np.arange(size)], bits, tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tobytes() for x in out], pa.binary())], [*batch.schema.names, "hashes"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInArrow(hashes, f"{schema}, hashes binary")


def links_within(x: np.ndarray, weight: np.ndarray, earlier: np.ndarray, upper: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a cell: how many others it links (by weight), and the smallest row of its group.

    Pairs with an equal hash in one of the ``earlier`` tables have met there. If any row is ``upper``,
    those are compared with the others only.
    """
    norm, two_sides = np.sqrt((x * x).sum(1)), upper.any()
    links, group = np.zeros(len(x), np.int64), np.arange(len(x))
    step = max(1, PAIRS_AT_ONCE // len(x))
    for a in range(0, len(x), step):
        rows = np.arange(a, min(a + step, len(x)))
        near = x[a : a + step] @ x.T >= cosine * norm[rows, None] * norm
        if two_sides:
            near &= upper[rows, None] != upper
        else:
            near[rows - a, rows] = False
        i, j = np.nonzero(near)
        if len(i):
            new = ~(earlier[a + i] == earlier[j]).any(1)
            i, j = a + i[new], j[new]
            links += np.bincount(i, weight[j], len(x)).astype(np.int64)
            group = joined(group, i, j)
    return links, group


def _linked(cells: DataFrame, cosine: float, tables: int) -> DataFrame:
    """Per vector and cell: how many others it links (by weight), and the group it falls into there."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids, weight, side, place = (table.column(c).to_numpy() for c in ("vec_id", "weight", "side", "table"))
            hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint32).reshape(-1, tables)
            vectors = table.column("embedding").combine_chunks()
            flat, offsets = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.concatenate(([0], np.cumsum(np.diff(vectors.offsets.to_numpy()))))
            out = []
            for start, end in group_bounds(table.column("cell").to_numpy()):
                x = flat[offsets[start] : offsets[end]].reshape(end - start, -1)
                links, group = links_within(x, weight[start:end], hashes[start:end, : place[start]], side[start:end] == 1, cosine)
                rows = np.flatnonzero(links)
                if len(rows):  # ids are sorted: the smallest row has the smallest id
                    out.append((ids[start + rows], links[rows], ids[start + group[rows]]))
            a, links, b = map(np.concatenate, zip(*out)) if out else (np.zeros(0, np.int64),) * 3
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(links), pa.array(b)], ["vec_id", "links", "first"])

    return cells.repartition("cell").sortWithinPartitions("cell", "vec_id").mapInArrow(compare, "vec_id long, links long, first long")


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``cosine`` and group them.

    Returns per row: ``vec_id`` (an integer), ``n_links``, ``component_id`` (smallest id reachable)
    and ``kept``. Vectors that are NULL, empty, zero or hold NULL or non-finite parts, rows without
    a label or an id, and vectors of different length link with nothing. Repeated rows link.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.when(F.coalesce(usable, F.lit(False)), F.col("embedding")).alias("embedding"))
    nodes = rows.where("embedding is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"))
    largest = vectors.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0]
    bits, tables = hash_shape(largest or 0, cosine)
    nodes = saved(_with_hashes(nodes.select("vec_id", "weight", "label", "embedding"), bits, tables), "near-vectors")

    hashed = nodes.select("vec_id", "label", F.size("embedding").alias("length"), "hashes", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table"))
    keyed = hashed.select("vec_id", "table", F.xxhash64("label", "length", "table", F.expr("substring(hashes, 4 * table + 1, 4)")).alias("key"))
    cells = comparison_cells(keyed, "vec_id", BLOCK).join(nodes.drop("label"), "vec_id")
    found = saved(_linked(cells, cosine, tables), "near-vectors")
    groups = connected_components(found.select("vec_id", "first"), "near-vectors").withColumnRenamed("id", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    placed = nodes.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return (
        rows.join(placed, ["label", "embedding"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))
    )
