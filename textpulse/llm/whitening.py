"""Whitening of embeddings from exact integer moments.

Vectors are rounded to integers. For every pair of dimensions the sum of products over all rows
comes from bit planes: each dimension is shifted to start at zero, its bits are packed across
rows into 64-bit words, and the products are AND-popcounts of two planes weighted by their place
values. So the covariance is exact whatever the order in which rows are read, and only its
division and the eigenvectors are in floating point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
# Rows whose planes are packed at once.
PACKED_ROWS = 8192
# Rounded entries stay within this, so that sums of a batch fit 64 bits.
LARGEST = 2**50


def rounded(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """Rows of a batch as integers: each entry times ``SCALE``, rounded down, without the constant shift."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(-1, size)


def plane_moments(x: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Sums of each column, and sums of products of each two columns, both exact.

    ``x`` holds integers. Column i becomes its minimum plus bit planes; with shifted columns u and v,
    the sum of u * v is the sum over planes a of u and b of v of ``2**(a + b) * popcount(a AND b)``.
    """
    rows, size = x.shape
    least = x.min(0)
    u = (x - least).T
    width = max(1, int(u.max()).bit_length())
    bits = ((u[:, None] >> np.arange(width)[:, None]) & 1).astype(np.uint8).reshape(size * width, rows)
    packed = np.packbits(np.pad(bits, ((0, 0), (0, -rows % 64))), axis=1).view(np.uint64)
    products = np.zeros((size, size), object if 2 * width + rows.bit_length() > 62 else np.int64)
    sums = [0] * size
    for p, plane in enumerate(packed):
        i, a = divmod(p, width)
        both = np.bitwise_count(plane & packed[i * width :]).sum(1, dtype=np.int64).reshape(-1, width).astype(products.dtype)
        products[i, i:] += (both * np.array([1 << (a + b) for b in range(width)], products.dtype)).sum(1)
        sums[i] += int(np.bitwise_count(plane).sum(dtype=np.int64)) << a
    low = least.tolist()
    exact = products.tolist()
    cross = [[exact[i][j] + low[i] * sums[j] + low[j] * sums[i] + rows * low[i] * low[j] if j >= i else 0 for j in range(size)] for i in range(size)]
    return [s + rows * m for s, m in zip(sums, low)], cross


def moments(vectors: DataFrame, size: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of rows, sums, and sums of products of all rows; each task sends one row for each pair of dimensions."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, cross = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            for start in range(0, batch.num_rows, PACKED_ROWS):
                x = rounded(batch.slice(start, PACKED_ROWS), size)
                s, c = plane_moments(x)
                n, sums, cross = n + len(x), sums + np.array(s, object), cross + np.array(c, object)
        if n:
            i, j = np.triu_indices(size)
            values = [n, *sums.tolist(), *cross[i, j].tolist()]
            places = (np.concatenate(([-1], np.full(size, -1), i)), np.concatenate(([-1], np.arange(size), j)))
            # whole numbers of any size, as digits: the sums below are decimals
            yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(map(str, values), pa.string())], ["i", "j", "value"])

    parts = vectors.select("embedding").mapInArrow(add, "i long, j long, value string")
    found = parts.groupBy("i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    value = {(r["i"], r["j"]): int(r["value"]) for r in found}
    n = value.get((-1, -1), 0)
    return n, [value.get((-1, j), 0) for j in range(size)], [[value.get((min(i, j), max(i, j)), 0) for j in range(size)] for i in range(size)]


def principal_axes(n: int, sums: list[int], cross: list[list[int]], components: int) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Axes scaled to unit variance, explained shares, total variance and largest error of the whitened covariance.

    The covariance is centred in integers, ``n * cross - sums * sums``, before the one division by n squared.
    Directions without variance have no axis.
    """
    size = len(sums)
    covariance = np.array([[(n * cross[i][j] - sums[i] * sums[j]) / (n * n) for j in range(size)] for i in range(size)])
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(), 0) * size * np.finfo(float).eps]
    total = float(np.trace(covariance))
    axes = vectors[:, order] / np.sqrt(values[order])
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(order))).max() if len(order) else 0.0
    return axes, values[order] / total if total else values[order], total, float(error)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project embeddings on their principal components, each scaled to unit variance.

    Returns per vector and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (vectors fitted), ``deviation`` (n squared times the squared distance from the mean, of the rounded
    entries; NULL if beyond 64 bits), ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error`` (largest difference of the whitened covariance from the identity).

    Left out are vectors that are NULL, empty or hold NULL or non-finite entries, vectors that
    don't have the commonest length (of equally common ones, the longer), and components without
    variance. Repeated rows count each; other columns are ignored; an empty table gives no rows.
    The moments take dimensions squared, not rows, on the submitting side.
    """
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.where(usable & (F.size("embedding") > 0)).select("vec_id", "embedding")
    commonest = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if commonest is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = commonest["size"]
    rows = rows.where(F.size("embedding") == size)
    n, sums, cross = moments(rows, size)
    axes, explained, _, error = principal_axes(n, sums, cross, components)
    k, mean = axes.shape[1], np.array([s / n for s in sums])
    squares = sum(s * s for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = rounded(batch, size)
            whole = x if np.abs(x).max(initial=0) < 2**20 else x.astype(object)
            own = (whole * whole).sum(1).tolist()
            with_sums = (whole.astype(object) @ np.array(sums, object)).tolist() if sum(map(abs, sums)) >= 2**42 else (whole @ np.array(sums)).tolist()
            far = [n * (n * a - 2 * b) + squares for a, b in zip(own, with_sums)]
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)),
                pa.array([f if f < 2**63 else None for f in far], pa.int64()).take(pa.array(each)),
                pa.array(((x - mean) @ axes).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
