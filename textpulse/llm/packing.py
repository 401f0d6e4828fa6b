"""Packing tokenised documents into training sequences by the sum-of-squares rule.

Pieces are placed from the longest to the shortest. Each goes into the open sequence whose choice
leaves the smallest sum, over all gaps, of the squared number of open sequences with that gap:
gaps stay varied, so later pieces find one that fits. A sequence is opened only when no open one
has room. Only lengths matter to the rule, so token ids stay out of the packing.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textpulse.llm.common import saved

CAPACITY, END = 2048, 0
# Pieces packed together; each such part wastes less than about one sequence.
PART_PIECES = 200_000
# Distinct words a worker remembers before it starts afresh, and characters it splits at once.
REMEMBERED, CHUNK = 1_200_000, 1_000_000
# Letters, and perhaps marks after them, alone in their line.
PLAIN = re.compile(r"^([^\W\d_]+)([.,;:!?#*&]*)$", re.MULTILINE)


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers; agrees with encoding each whole text.

    A tokenizer that drops spaces and never merges across them encodes each distinct word once. If it
    also marks the tokens that end a word, new words are encoded as one text and told apart by the marks.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
        self.tokenizer, self.known = Tokenizer.from_str(definition), {"": b""}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        whole, *alone = self._encode(["a\n b.. ", "a", "b", ".."])
        self.by_word = whole == b"".join(alone)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        last = {i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)}
        self.closes = np.isin(np.arange(max(last, default=0) + 1), list(last))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that are letters only or marks only."""
        ids = self._encode([" ".join(words)])[0]
        tokens = np.frombuffer(ids, "<u4")
        ends = [0, *(4 * (np.flatnonzero(self.closes[np.minimum(tokens, len(self.closes) - 1)]) + 1)).tolist()]
        return [ids[a:b] for a, b in zip(ends, ends[1:])] if len(ends) == len(words) + 1 else self._encode(words)

    def _learn(self, words: set[str]) -> None:
        pairs = PLAIN.findall("\n".join(words))
        heads, marks = [a for a, _ in pairs], [b for _, b in pairs]
        parts = list({*heads, *marks}.difference(self.known))
        self.known.update(zip(parts, self._encode_words(parts)))
        plain, ids = list(map(add, heads, marks)), self.known.__getitem__
        self.known.update(zip(plain, map(add, map(ids, heads), map(ids, marks))))
        others = list(words.difference(plain))
        self.known.update(zip(others, self._encode(others)))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about ``CHUNK`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHUNK:
            yield held
            held, size = [], 0
    yield held


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """The documents' tokens, each document closed by the id ``end`` and cut only if longer than ``capacity``.

    Returns per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length`` and ``ids`` (little-endian 32-bit integers). NULL and empty texts are a single ``end``;
    repeated rows count each; other columns are ignored. The tokenizer's file is read where the job is
    submitted, so executors need no copy.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    closing = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            at = 0
            for texts in _chunks([t or "" for t in batch.column("text").to_pylist()]):
                ids = [x + closing for x in encoder.encode(texts)]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(ids)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                parts = [ids[r][4 * s : 4 * (s + n)] for r, s, n in zip(row.tolist(), start.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at + row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(parts, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])
                at += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece by the sum-of-squares rule, the longest pieces first."""
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity, np.int64)  # open sequences by gap; full ones are closed
    having: list[list[int]] = [[] for _ in range(capacity)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gaps = size + np.flatnonzero(count[size:])
        if len(gaps):
            # half the change of the sum of squares, less a constant; a full sequence leaves the sum
            change = np.where(gaps > size, count[gaps - size] + 0.5, 0) - count[gaps]
            gap = int(gaps[change.argmin()])
            count[gap] -= 1
            sequence[i] = having[gap].pop()
        else:
            gap, sequence[i] = capacity, opened
            opened += 1
        offset[i] = capacity - gap
        if gap > size:
            count[gap - size] += 1
            having[gap - size].append(int(sequence[i]))
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: places in as few sequences of ``capacity`` as the rule finds.

    Needs a column ``length`` from 1 to ``capacity``; other columns stay, but those named like the two
    new ones are replaced. Rows are dealt evenly into parts that are packed apart, whatever their values.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"), "packing")
    parts = max(1, math.ceil(pieces.count() / PART_PIECES))

    def pack(part: pa.Table) -> pa.Table:
        sequence, offset = place(part.column("length").to_numpy(), capacity)
        number = part.column("packing_part")[0].as_py()
        return part.drop_columns(["packing_part"]).append_column("sequence_id", pa.array(sequence + (number << 32))).append_column("offset", pa.array(offset))

    schema = pieces.limit(0).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return pieces.withColumn("packing_part", F.pmod(F.monotonically_increasing_id(), F.lit(parts))).groupBy("packing_part").applyInArrow(pack, schema)


def training_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Whole sequences ready for training: ``sequence_id``, ``length`` and ``ids`` of the packed pieces in order."""
    pieces = saved(token_pieces(docs, tokenizer_path, capacity).withColumn("piece_id", F.monotonically_increasing_id()), "packing")
    placed = pack_pieces(pieces.select("piece_id", "length"), capacity).select("piece_id", "sequence_id", "offset")
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return pieces.join(placed, "piece_id").groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
