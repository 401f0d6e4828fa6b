"""Find benchmark items inside training documents.

The items form a BM25 inverted index. Every document is cut into overlapping passages and each
passage is a query; the scores are divided by what the item itself would score, so one threshold
fits short and long items. Postings carry the highest score of each block of items, which lets
block-max WAND pass over items that cannot reach the threshold; passages in which no block can
reach it are skipped at once. An item found this way counts as a leak when the document
holds most word runs of both its question and its answer (its last sentence).
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from textpulse.llm.common import plain_words, utf8_values

PASSAGE, STEP = 64, 32  # words
K1, B = 1.2, 0.75
# Share of its own score at which a passage retrieves an item. Items enter the index in parts of
# at most STEP words, so some passage holds any part whole.
SHARE = 0.6
# Words in more than this share of the parts tell little; only parts made of nothing else keep them.
COMMON = 0.02
SHINGLE, OVERLAP, EACH = 5, 0.8, 0.5
BLOCK = 16
STEPS_AT_ONCE = 1024
# Items indexed at once; a larger benchmark takes one search per part, so the index stays bounded.
INDEX_ITEMS = 20_000
SENTENCE_END = re.compile(rb"(?<=[.!?])\s+|\n+")


def runs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``SHINGLE`` words; fewer words are one run."""
    if not words:
        return set()
    size = min(SHINGLE, len(words))
    return set(zip(*(words[i:] for i in range(size))))


def question_and_answer(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """Words of the item up to its last sentence, and of that sentence (none if it is the only one)."""
    sentences = [w for s in SENTENCE_END.split(text) if (w := plain_words(s))]
    return ([w for s in sentences[:-1] for w in s], sentences[-1]) if len(sentences) > 1 else (sum(sentences, []), [])


class ItemIndex:
    """Inverted index of benchmark items with block maxima."""

    def __init__(self, items: list[tuple[int, bytes]]):
        parts = [(i, *question_and_answer(text)) for i, text in items]
        parts = [x for x in parts if x[1]]
        self.ids = [i for i, _, _ in parts]
        self.runs = [(runs(q), runs(a)) for _, q, a in parts]
        cuts = [(row, (q + a)[k : k + n]) for row, (_, q, a) in enumerate(parts) for n in [-(-len(q + a) // -(-len(q + a) // STEP))] for k in range(0, len(q + a), n)]
        self.owner = [row for row, _ in cuts]
        counts = [Counter(words) for _, words in cuts]
        sizes = [c.total() for c in counts]
        mean = sum(sizes) / max(1, len(sizes))
        spread = Counter(w for c in counts for w in c)
        common = {w for w, n in spread.items() if n > max(1, COMMON * len(cuts))}
        counts = [{w: n for w, n in c.items() if w not in common} or c for c in counts]
        rarity = {w: np.log(1 + (len(cuts) - n + 0.5) / (n + 0.5)) for w, n in spread.items()}
        postings = defaultdict(list)
        for row, (c, size) in enumerate(zip(counts, sizes)):
            score = {w: rarity[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean)) for w, n in c.items()}
            needed = SHARE * sum(score.values())
            for w, s in score.items():
                postings[w].append((row, s / needed))
        self.terms = list(postings)
        self.number = {w: i + 1 for i, w in enumerate(self.terms)}
        self.rows = [[r for r, _ in postings[w]] for w in self.terms]
        self.scores = [[s for _, s in postings[w]] for w in self.terms]
        self.blocks = [self._block_maxima(r, s) for r, s in zip(self.rows, self.scores)]
        self.highest = [max(s) for s in self.scores]
        self.first = np.concatenate(([0, 0], np.cumsum([len(b) for b in self.blocks], dtype=np.int64)))
        self.block_of = np.array([b for blocks in self.blocks for b in blocks], np.int64)
        self.block_best = np.array([s for blocks in self.blocks for s in blocks.values()])

    @staticmethod
    def _block_maxima(rows: list[int], scores: list[float]) -> dict[int, float]:
        best: dict[int, float] = {}
        for r, s in zip(rows, scores):
            best[r // BLOCK] = max(best.get(r // BLOCK, 0.0), s)
        return best

    def search(self, terms: list[int]) -> list[int]:
        """All indexed parts whose score against the terms reaches 1, by block-max WAND."""
        cursors = [[self.rows[t][0], 0, t] for t in terms]
        found = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for k, (row, _, t) in enumerate(cursors):
                bound += self.highest[t]
                if bound >= 1:
                    pivot = row
                    break
            if pivot is None:
                break
            while k + 1 < len(cursors) and cursors[k + 1][0] == pivot:
                k += 1
            block = pivot // BLOCK
            if sum(self.blocks[t].get(block, 0.0) for _, _, t in cursors[: k + 1]) < 1:
                # no item of this block, nor one before the next term's, can reach the threshold
                target = (block + 1) * BLOCK
                if k + 1 < len(cursors):
                    target = min(target, cursors[k + 1][0])
            elif cursors[0][0] == pivot:
                if sum(self.scores[t][at] for _, at, t in cursors[: k + 1]) >= 1:
                    found.append(pivot)
                target = pivot + 1
            else:
                target = pivot
            for cursor in cursors[: k + 1]:
                rows = self.rows[cursor[2]]
                while cursor[1] < len(rows) and rows[cursor[1]] < target:
                    cursor[1] += 1
                cursor[0] = rows[cursor[1]] if cursor[1] < len(rows) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def _promising(self, terms: np.ndarray) -> list[int]:
        """First words of the passages in which some block of items may reach the threshold."""
        found, width = [], int(self.block_of.max()) + 1
        for a in range(0, len(terms), STEP * STEPS_AT_ONCE):
            part = terms[a : a + STEP * STEPS_AT_ONCE + STEP]
            many = self.first[part + 1] - self.first[part]
            at = np.arange(many.sum()) + np.repeat(self.first[part] - np.cumsum(many) + many, many)
            steps = -(-len(part) // STEP)
            cell = np.repeat(np.arange(len(part)) // STEP, many) * width + self.block_of[at]
            reach = np.bincount(cell, self.block_best[at], steps * width).reshape(steps, width)
            reach[:-1] += reach[1:]
            found += (a + STEP * np.flatnonzero((reach >= 1 - 1e-9).any(1))).tolist()
        return found

    def leaks(self, text: bytes) -> list[tuple[int, float, float]]:
        """Items that the text holds: id, and the shares of the question's and the answer's word runs."""
        words = plain_words(text)
        if not words or not self.ids:
            return []
        terms = np.array(list(map(self.number.get, words, repeat(0))))
        rows: set[int] = set()
        for start in self._promising(terms):
            distinct = np.unique(terms[start : start + PASSAGE])
            rows.update(self.owner[part] for part in self.search((distinct[distinct > 0] - 1).tolist()))
        if not rows:
            return []
        held, out = [runs_of_size(words, n) for n in range(SHINGLE + 1)], []
        for row in sorted(rows):
            shares, both = [], [0, 0]
            for part in self.runs[row]:
                shared = len(part & held[len(next(iter(part)))]()) if part else 0
                shares.append(shared / len(part) if part else 1.0)
                both = [both[0] + shared, both[1] + len(part)]
            if both[0] >= OVERLAP * both[1] and min(shares) >= EACH:
                out.append((self.ids[row], *shares))
        return out


def runs_of_size(words: list[bytes], size: int):
    """A function that gives the text's distinct runs of ``size`` words, built when first asked for."""
    made: list[set] = []

    def get() -> set[tuple[bytes, ...]]:
        if not made:
            made.append(set(zip(*(words[i:] for i in range(size)))))
        return made[0]

    return get


def _index_parts(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's items in parts that one index holds."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    parts = max(1, -(-items.count() // INDEX_ITEMS))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "text")
        yield [(r["item_id"], r["text"].encode()) for r in chosen.collect()]


def holds_item(text: Column, benchmark: DataFrame) -> Column:
    """Whether the text holds an item of the benchmark."""
    held = F.lit(False)
    for items in _index_parts(benchmark):
        held = held | _holds(items)(text)
    return held


def _holds(items: list[tuple[int, bytes]]):
    @pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items)
        for texts in batches:
            yield pd.Series([bool(index.leaks((t or "").encode())) for t in texts], dtype="bool")

    return holds


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Returns ``doc_id``, ``item_id``, ``question_overlap`` and ``answer_overlap`` (shares of the word
    runs found). Items without words and NULL or empty texts match nothing; an item without a
    second sentence has no answer, which counts as found. Repeated rows give repeated results.
    """
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    found = None
    for items in _index_parts(benchmark):
        one = docs.select("doc_id", "text").mapInArrow(_searcher(items, item_type), f"doc_id {id_type}, item_id {item_type}, question_overlap double, answer_overlap double")
        found = one if found is None else found.unionAll(one)
    return found


def _searcher(items: list[tuple[int, bytes]], item_type: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        for batch in batches:
            hits = [(row, *hit) for row, text in enumerate(utf8_values(batch.column("text"))) for hit in index.leaks(text)]
            rows, ids, questions, answers = zip(*hits) if hits else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(ids, {"int": pa.int32(), "string": pa.string()}.get(item_type, pa.int64())),
                pa.array(questions, pa.float64()), pa.array(answers, pa.float64()),
            ], ["doc_id", "item_id", "question_overlap", "answer_overlap"])

    return search
