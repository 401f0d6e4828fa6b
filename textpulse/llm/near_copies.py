"""Near copies among documents, found with HyperMinHash sketches and confirmed on the whole texts.

A document is the set of its runs of ``SHINGLE`` words. Its sketch keeps, for each of
``REGISTERS`` ranges of the hash space, the smallest hash in compressed form: the number of
leading zeros and ten bits after them. Bands of four registers put similar documents into
common buckets. There the share of equal registers, corrected for chance collisions of the
compressed values, says which pairs to confirm. At a similarity of 0.8 a pair misses all bands
with a probability of about 0.00003.

Documents with equal sets are one node from the start. Buckets are searched twice: first each
document is paired with its closest predecessors only, which joins large groups of copies with
few pairs; then whole cells of documents are compared where groups may still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.common import group_bounds, hash_words, mix, saved, utf8_values, whole_groups, words_of
from textpulse.llm.linking import comparison_cells, connected_components

SHINGLE, SIMILARITY = 5, 80  # words; per cent of the union
REGISTERS, BAND, MANTISSA = 80, 4, 10
BANDS = REGISTERS // BAND
# Chance that two different minima look alike: equal leading zeros, then equal bits.
CHANCE = 2.0**-MANTISSA / 3
MARGIN = 4.0  # standard errors below the threshold at which a pair is still confirmed
BLOCK = 500
FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word runs; fewer words count as one run."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.uint64)
    h = hash_words(words, len(words))
    width = min(size, len(h))
    runs = sum((h[i : len(h) - width + 1 + i] * FACTORS[i] for i in range(1, width)), h[: len(h) - width + 1] * FACTORS[0])
    return np.unique(mix(runs + np.uint64(width)))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compressed minimum of each range of the hash space; 0 for a range without hashes."""
    spread = (hashes >> np.uint64(32)) * np.uint64(REGISTERS)
    bucket = (spread >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    fraction, exponent = np.frexp((spread[first] & np.uint64(0xFFFFFFFF)).astype(np.float64) + 1)
    out = np.zeros(REGISTERS, np.uint16)
    out[bucket[first]] = ((33 - exponent) << MANTISSA) + ((2 * fraction - 1) * (1 << MANTISSA)).astype(np.int64) + 1
    return out


def document_sketches(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, set size ``n``, 128 bits that identify the set (``f1``, ``f2``) and the sketch."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in utf8_values(batch.column("text")):
                h = shingles(text, shingle)
                rows.append((len(h), h.sum(dtype=np.uint64), mix(h ^ FACTORS[9]).sum(dtype=np.uint64), sketch(h).tobytes()))
            n, f1, f2, registers = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(np.array(f1, np.uint64).view(np.int64)),
                pa.array(np.array(f2, np.uint64).view(np.int64)), pa.array(registers, pa.binary()),
            ], ["doc_id", "n", "f1", "f2", "registers"])

    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {id_type}, n long, f1 long, f2 long, registers binary")


def likely_pairs(registers: np.ndarray, n: np.ndarray, one: np.ndarray, two: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (of rows ``one`` and rows ``two``) that may reach the similarity, with the estimate."""
    found = []
    step = max(1, 4_000_000 // (REGISTERS * max(1, len(two))))
    other = registers[two]
    for a in range(0, len(one), step):
        rows = one[a : a + step]
        small, large = np.minimum(n[rows][:, None], n[two]), np.maximum(n[rows][:, None], n[two])
        i, j = np.nonzero((100 * small >= similarity * large) & (rows[:, None] != two))
        if not len(i):
            continue
        left, right = registers[rows[i]], other[j]
        used = ((left | right) > 0).sum(1)
        share = ((left == right) & (left > 0)).sum(1) / used
        estimate = (share - CHANCE) / (1 - CHANCE)
        good = estimate >= similarity / 100 - MARGIN * np.sqrt(0.25 / used)
        found.append((rows[i[good]], two[j[good]], estimate[good]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _cell_columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    return tuple(table.column(c).to_numpy() for c in ("doc_id", "group", "side", "cell"))


def _sides(rows: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """The rows of a cell to compare with each other, and whether they are two different sides."""
    upper = side[rows] == 1
    return (rows[~upper], rows[upper], True) if upper.any() else (rows, rows, False)


def closest_pairs(cells: DataFrame, similarity: int) -> DataFrame:
    """For each document of a cell, its most similar predecessor and the first similar one."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids, _, side, cell = _cell_columns(table)
            n, registers = table.column("n").to_numpy(), _registers(table)
            out = []
            for start, end in group_bounds(cell):
                one, two, split = _sides(np.arange(start, end), side)
                i, j, estimate = likely_pairs(registers, n, one, two, similarity)
                if not split:
                    once = ids[i] > ids[j]
                    i, j, estimate = i[once], j[once], estimate[once]
                for order in (np.lexsort((-estimate, i)), np.lexsort((ids[j], i))):
                    keep = order[np.flatnonzero(np.diff(i[order], prepend=-1))]
                    out.append((ids[i[keep]], ids[j[keep]]))
            a, b = map(np.concatenate, zip(*out)) if out else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    return _dealt(cells).mapInArrow(search, "a long, b long").distinct()


def _dealt(cells: DataFrame) -> DataFrame:
    return cells.repartition("cell").sortWithinPartitions("cell", "doc_id")


def _registers(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)


def unsettled(cells: DataFrame, similarity: int) -> DataFrame:
    """Rows of the cells that have a likely partner in another group, met there for the first time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            _, group, side, cell = _cell_columns(table)
            n, band, registers = table.column("n").to_numpy(), table.column("band").to_numpy(), _registers(table)
            bands, wanted = registers.view(np.uint64), np.zeros(len(cell), bool)
            for start, end in group_bounds(cell):
                if (group[start:end] == group[start]).all():
                    continue
                one, two, _ = _sides(np.arange(start, end), side)
                i, j, _ = likely_pairs(registers, n, one, two, similarity)
                apart = group[i] != group[j]
                i, j = i[apart], j[apart]
                earlier = ((bands[i] == bands[j]) & (bands[i] > 0))[:, : band[start]].any(1)
                wanted[i[~earlier]] = wanted[j[~earlier]] = True
            yield from table.select(["cell", "side", "doc_id", "group"]).filter(pa.array(wanted)).to_batches()

    return _dealt(cells).mapInArrow(search, "cell long, side int, doc_id long, group long")


def links_between_groups(rows: DataFrame, docs: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Confirmed links of documents in different groups, compared on whole texts cell by cell.

    Every document of a cell gets one link to the first document that it reaches there, so the
    result grows with the documents and not with their pairs.
    """
    texts = rows.join(docs.select("doc_id", "text"), "doc_id").select("cell", "side", "doc_id", "group", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids, group, side, cell = _cell_columns(table)
            sets = [shingles(t, shingle) for t in utf8_values(table.column("text"))]
            out = []
            for start, end in group_bounds(cell):
                shared, size = common_counts(sets[start:end]), np.array([len(s) for s in sets[start:end]])
                linked = (shared > 0) & (100 * shared >= similarity * (size[:, None] + size - shared))
                first, before = np.arange(end - start), None
                i, j = np.nonzero(linked | (group[start:end, None] == group[start:end]))
                while before is None or (first != before).any():
                    before = first.copy()
                    np.minimum.at(first, i, before[j])
                out.append((ids[start:end], ids[start + first]))
            a, b = map(np.concatenate, zip(*out)) if out else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return _dealt(texts).mapInArrow(compare, "a long, b long").where("a <> b")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    total = np.diag([len(s) for s in sets]).astype(np.float32)
    use = np.flatnonzero(count > 1)  # a run that one document alone holds is in no intersection
    number = np.full(len(values), -1)
    number[use] = np.arange(len(use))
    column = number[column]
    for a in range(0, len(use), 4096):
        here = (column >= a) & (column < a + 4096)
        held = np.zeros((len(sets), min(4096, len(use) - a)), np.float32)
        held[row[here], column[here] - a] = 1
        both = held @ held.T
        np.fill_diagonal(both, 0)
        total += both
    return total.astype(np.int64)


def confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """The pairs whose whole shingle sets reach the similarity."""
    texts = docs.select("doc_id", "text")
    both = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            good = []
            for a, b in zip(utf8_values(batch.column("text_a")), utf8_values(batch.column("text_b"))):
                if len(known) > 64:
                    known.clear()
                for text in (a, b):
                    if text not in known:
                        known[text] = shingles(text, shingle)
                x, y = known[a], known[b]
                shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                good.append(shared > 0 and 100 * shared >= similarity * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose word-run sets share ``similarity`` per cent of their union, directly or over others.

    Returns per document: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of its group)
    and ``kept`` (whether it is that document). Ids are integers. Documents without words, NULL
    and empty texts stand alone, as do rows without an id. Repeated rows are copies of each other.
    """
    sketches = saved(document_sketches(docs, shingle), "near-copies")
    linkable = sketches.where("n > 0 and doc_id is not null")
    same = ["n", "f1", "f2"]
    nodes = saved(linkable.groupBy(*same, "registers").agg(F.min("doc_id").alias("doc_id")), "near-copies")

    bands = nodes.select("doc_id", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    piece = F.expr(f"substring(registers, band * {2 * BAND} + 1, {2 * BAND})")
    keyed = bands.withColumn("piece", piece).where(F.col("piece") != F.lit(bytes(2 * BAND))).select("doc_id", "band", F.xxhash64("band", "piece").alias("key"))
    cells = saved(comparison_cells(keyed, "doc_id", BLOCK).join(nodes.select("doc_id", "n", "registers"), "doc_id"), "near-copies")

    close = closest_pairs(cells.withColumn("group", F.col("doc_id")), similarity)
    links = saved(confirmed(close, docs, shingle, similarity), "near-copies")
    groups = connected_components(links, "near-copies").select(F.col("id").alias("doc_id"), F.col("component").alias("group"))
    regrouped = cells.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    more = saved(links_between_groups(unsettled(regrouped, similarity), docs, shingle, similarity), "near-copies")
    groups = connected_components(links.unionAll(more), "near-copies").select(F.col("id").alias("doc_id"), "component")

    placed = nodes.join(groups, "doc_id", "left").select(*same, F.coalesce("component", "doc_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n") > 0), F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketches.drop("registers").join(placed, same, "left")
        .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )
