"""Phrases whose words occur together far more often than apart, per language.

The text from each word on (its next words, up to the longest phrase) is a suffix. Suffixes are
dealt into parts by their leading words, and each part is sorted by multikey three-way quicksort:
rows split into those whose next word is less than, equal to or greater than a pivot's. The equal
rows share a phrase, so their number is its count, and they are sorted on by the following word.
Partitions too small to hold a frequent phrase are abandoned.

Words travel as 64-bit hashes, checked against collisions. A hot leading word or phrase would
overfill its part, so its suffixes are dealt out by more of their words; ``Routes`` knows how many.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textpulse.llm.common import hash_words, mix, saved

LONGEST, LEAST, TOP = 4, 30, 2000
ABSORBED = 80  # percent of a phrase's uses that lie inside a longer phrase and make it redundant
NO_LANGUAGE = "und"
# Text bytes split at once, text bytes whose suffixes are sorted as one part, and counters for each part.
CHUNK, PART_BYTES, SLOTS_PER_PART, MOST_SLOTS = 2_000_000, 10_000_000, 64, 2**20
# Separators of pieces become a mark of their own; A-Z become lower case.
BREAK = b"."
FOLDED = bytes(46 if b in b".,;:!?" or 10 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, words and word hashes of runs of texts; pieces end with the word ``BREAK`` and hash 0."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        size = dict.fromkeys(batch.column("lang").unique().to_pylist(), 0)
        for last, (lang, text) in enumerate(zip(batch.column("lang").to_pylist(), (t.as_py() for t in batch.column("text").cast(pa.binary()))), 1 - batch.num_rows):
            held.setdefault(lang, []).append(text or b"")
            size[lang] += len(text or b"")
            for full in list(held) if last == 0 else [lang] if size[lang] >= CHUNK else []:
                words = (BREAK.join(held.pop(full)) + BREAK).translate(FOLDED).replace(BREAK, b" . ").split()
                size[full] = 0
                hashes = mix(hash_words(words, len(words)) + np.uint64(xxhash.xxh3_64_intdigest(full.encode(), seed=1)))
                ends = np.fromiter((w == BREAK for w in words), bool, len(words))
                yield full, words, np.where(ends, np.uint64(0), np.maximum(hashes, np.uint64(1)))


def suffixes(hashes: np.ndarray) -> np.ndarray:
    """Each word with those after it in its piece: ``LONGEST`` rows, 0 after the piece's end."""
    padded = np.concatenate((hashes, np.zeros(LONGEST - 1, np.uint64)))
    rows = [hashes]
    for i in range(1, LONGEST):
        rows.append(np.where(rows[-1] == 0, np.uint64(0), padded[i : i + len(hashes)]))
    return np.stack(rows)[:, hashes != 0]


def prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the first word, of the first two and so on, for each suffix."""
    out = [words[0]]
    for row in words[1:]:
        out.append(mix(out[-1] * np.uint64(3) + row))
    return np.stack(out)


class Routes:
    """How many leading words decide a suffix's part: the fewest whose counter stays below a part's size.

    The counters are a table of fixed size, one for each prefix length and hash, so they can only
    overstate a prefix. That costs nothing but a sum of partial counts.
    """

    def __init__(self, parts: int):
        self.parts = parts
        self.slots = min(MOST_SLOTS, SLOTS_PER_PART * parts)
        self.hot = np.zeros((LONGEST - 1, self.slots), bool)

    def load(self, prefixes: np.ndarray) -> np.ndarray:
        places = (prefixes[:-1] % np.uint64(self.slots)).astype(np.int64)
        return np.stack([np.bincount(p, minlength=self.slots) for p in places])

    def route(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part of each suffix, and the number of words that decided it."""
        depth = np.full(prefixes.shape[1], LONGEST)
        for i in reversed(range(LONGEST - 1)):
            depth[~self.hot[i, (prefixes[i] % np.uint64(self.slots)).astype(np.int64)]] = i + 1
        chosen = prefixes[depth - 1, np.arange(len(depth))]
        return (mix(chosen) % np.uint64(self.parts)).astype(np.int64), depth


def _word_counts(docs: DataFrame, routes: Routes) -> DataFrame:
    """Uses of each word (``lang``, ``hash``, ``word``), and in rows without a word the load of each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = np.zeros((LONGEST - 1, routes.slots), np.int64)
        for lang, words, hashes in _chunks(batches):
            load += routes.load(prefix_hashes(suffixes(hashes)))
            known, first, n = np.unique(hashes, return_index=True, return_counts=True)
            known, first, n = (x[known != 0] for x in (known, first, n))
            texts = pa.array([words[i] for i in first.tolist()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(known.view(np.int64)), texts, pa.array(n)], ["lang", "hash", "word", "n"])
        used = np.flatnonzero(load)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(used), pa.string()), pa.array(used), pa.nulls(len(used), pa.binary()), pa.array(load.ravel()[used])], ["lang", "hash", "word", "n"])

    return docs.mapInArrow(count, "lang string, hash long, word binary, n long").groupBy("lang", "hash", "word").agg(F.sum("n").alias("n"))


def _dealt_suffixes(docs: DataFrame, routes: Routes) -> DataFrame:
    """Distinct suffixes of two words or more with their uses, packed for each part and number of deciding words."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, hashes in _chunks(batches):
            words = suffixes(hashes)
            words = words[:, words[1] != 0]
            if not words.size:
                continue
            prefixes = prefix_hashes(words)
            part, depth = routes.route(prefixes)
            order = np.lexsort((prefixes[-1], part * (LONGEST + 1) + depth))
            words, part, depth = words[:, order], part[order], depth[order]
            del prefixes, order
            new = np.concatenate(([True], (words[:, 1:] != words[:, :-1]).any(0)))
            first = np.flatnonzero(new)
            uses = np.diff(np.append(first, len(new))).astype(np.int32)
            words, part, depth = words[:, first], part[first], depth[first]
            cuts = np.concatenate(([0], np.flatnonzero((part[1:] != part[:-1]) | (depth[1:] != depth[:-1])) + 1, [len(part)]))
            packed = []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                known, at = np.unique(words[:, a:b], return_inverse=True)
                packed.append((part[a], depth[a], known.tobytes(), at.astype(np.int32).tobytes(), uses[a:b].tobytes()))
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*packed), kinds)], ["part", "depth", "known", "words", "uses"])

    return docs.mapInArrow(deal, "part long, depth int, known binary, words binary, uses binary")


def sort_suffixes(words: np.ndarray, uses: np.ndarray, least: int, whole_from: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort; yields an example row, number of words and count of each phrase.

    ``words`` holds a row for each place in the suffix, with numbers from 1 on and 0 after the end.
    Phrases of fewer than ``whole_from`` words may continue in other parts, so none of them is abandoned.
    """
    stack = [(np.arange(words.shape[1]), 0)]
    while stack:
        rows, place = stack.pop()
        keys = words[place, rows]
        pivot = keys[len(keys) // 2]
        same = rows[keys == pivot]
        count = int(uses[same].sum())
        keep = least if place + 1 >= whole_from else 1
        if pivot and count >= keep:
            if place:
                yield int(same[0]), place + 1, count
            if place + 1 < len(words):
                stack.append((same, place + 1))
        if len(same) < len(rows):
            for other in (rows[keys < pivot], rows[keys > pivot]):
                if len(other) and (keep == 1 or uses[other].sum() >= keep):
                    stack.append((other, place))


def unpacked(part: pa.Table, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, suffixes as numbers of those hashes, and uses, of the rows that ``depth`` words decided.

    Several tasks share an executor's memory, so the packed arrays are read in place and unpacked one by one.
    """
    rows = np.flatnonzero(part.column("depth").to_numpy() == depth).tolist()
    known, packed, uses = ([np.frombuffer(part.column(name)[i].as_buffer(), kind) for i in rows] for name, kind in (("known", np.uint64), ("words", np.int32), ("uses", np.int32)))
    starts = np.cumsum([1, *map(len, known)]).tolist()
    known, numbers = np.unique(np.concatenate(([np.uint64(0)], *known)), return_inverse=True)
    numbers, uses = numbers.astype(np.int32), np.concatenate(uses)
    words, at = np.empty((LONGEST, len(uses)), np.int32), 0
    for start, end, x in zip(starts, starts[1:], packed):
        words[:, at : at + len(x) // LONGEST] = numbers[start:end][x.reshape(LONGEST, -1)]
        at += len(x) // LONGEST
    return known, words, uses


def _phrase_counts(dealt: DataFrame, least: int) -> DataFrame:
    """Phrases of two words or more (arrays of word hashes) with at least ``least`` uses."""

    def sort(part: pa.Table) -> pa.Table:
        phrases, counts = [], []
        for depth in part.column("depth").unique().to_pylist():
            known, words, uses = unpacked(part, depth)
            for row, size, count in sort_suffixes(words, uses, least, depth):
                phrases.append(known[words[:size, row]].view(np.int64))
                counts.append(count)
        return pa.table([pa.array(phrases, pa.list_(pa.int64())), pa.array(counts, pa.int64())], names=["phrase", "a"])

    found = dealt.groupBy("part").applyInArrow(sort, "phrase array<long>, a long")
    return found.groupBy("phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _scores(phrases: DataFrame, uses: DataFrame) -> DataFrame:
    """Each phrase with ``l``, ``r`` and ``score`` of its lowest-scoring cut; integer arithmetic throughout."""
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    cuts = cuts.withColumns({"first": F.slice("phrase", 1, F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k"))})
    cuts = cuts.join(uses.select(F.col("phrase").alias("first"), F.col("a").alias("l")), "first").join(uses.select(F.col("phrase").alias("rest"), F.col("a").alias("r")), "rest")
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    return cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("phrase", "a", "cut.l", "cut.r", "cut.score")


def _not_absorbed(scored: DataFrame, absorbed: int) -> DataFrame:
    """Phrases without a longer one around them that has ``absorbed`` percent of their uses or more."""
    inner = scored.where(F.size("phrase") > 2).select(F.col("a").alias("longer"), "phrase", F.explode(F.sequence(F.lit(2), F.size("phrase") - 1)).alias("size"))
    inner = inner.select("longer", F.explode(F.transform(F.sequence(F.lit(1), F.size("phrase") - F.col("size") + 1), lambda i: F.slice("phrase", i, F.col("size")))).alias("phrase"))
    around = inner.groupBy("phrase").agg(F.max("longer").alias("longer"))
    held = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * absorbed
    return scored.join(around, "phrase", "left").where(~F.coalesce(held, F.lit(False))).drop("longer")


def find_collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, absorbed: int = ABSORBED, part_bytes: int = PART_BYTES) -> DataFrame:
    """The ``top`` phrases of two to four words of each language by how much their parts depend on each other.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (uses), ``l`` and ``r`` (uses of the two parts at the
    weakest cut), ``n`` (words in the language) and ``score`` (``2 a / (l + r)`` in millionths, rounded
    down). Phrases don't cross punctuation or line ends; only A-Z are lower-cased. A phrase is left out
    if it has fewer than ``least`` uses or mostly occurs inside one longer phrase.

    NULL texts are empty and a NULL language is ``und``; repeated rows count each; other columns are
    ignored; an empty table gives no rows. ``part_bytes`` of text have their suffixes sorted in one task.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routes = Routes(max(1, math.ceil(size / part_bytes)))
    counted = saved(_word_counts(docs, routes), "collocations")
    words = counted.where("word is not null")
    clash = words.groupBy("hash").agg(F.count("*").alias("words"), F.sum("n").alias("n")).where((F.col("words") > 1) & (F.col("n") >= least))
    if not clash.isEmpty():
        raise ArithmeticError("two words share a 64-bit hash")
    loads = counted.where("word is null").select("hash", "n")
    limit = max(1, (words.agg(F.sum("n")).first()[0] or 0) // routes.parts)
    hot = [r["hash"] for r in loads.where(F.col("n") > limit).select("hash").collect()] if routes.parts > 1 else []
    routes.hot.ravel()[hot] = True

    phrases = saved(_phrase_counts(_dealt_suffixes(docs, routes), least), "collocations")
    frequent = words.where(F.col("n") >= least)
    uses = phrases.unionByName(frequent.select(F.array("hash").alias("phrase"), F.col("n").alias("a")))
    chosen = _not_absorbed(_scores(phrases, uses), absorbed)

    spelled = chosen.select("*", F.posexplode("phrase").alias("place", "hash")).join(frequent.select("hash", "lang", F.col("word").cast("string").alias("word")), "hash")
    spelled = spelled.groupBy("phrase", "lang", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = spelled.withColumn("phrase", F.array_join("words.word", " ")).withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
