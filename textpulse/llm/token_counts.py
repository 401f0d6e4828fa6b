"""Exact token counts under a SentencePiece BPE model, mostly by dictionary look-up.

No piece of such a vocabulary holds a space mark after another character, so no merge crosses
from a word into the next space: a text's tokens are those of its pre-tokens (spaces plus the
word after them), each encoded alone. ``whole_tokens`` encodes every vocabulary string that
starts a word and keeps those that come out as one token. Counting then looks words up in that
set and runs the merges only for the rest, once per distinct word of a worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MARK = "▁"
# Pre-tokens of a text that holds runs of spaces: spaces with the word after them, or at the end.
SPACED = re.compile(r" +[^ ]*")
# Distinct merged words a worker remembers before it starts afresh.
REMEMBERED = 500_000


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Words that the model encodes as exactly one token, each proved by encoding it.

    Raises ValueError for a model to which splitting at spaces does not apply.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(MARK in p.lstrip(MARK) for p in pieces):
        raise ValueError("the vocabulary has pieces that reach across a space")
    if model.encode("a  b ", out_type=str) != [*model.encode("a", out_type=str), MARK, *model.encode("b", out_type=str), MARK]:
        raise ValueError("the model changes or drops spaces")
    words = [p[1:] for p in pieces if p.startswith(MARK) and p[1:] and MARK not in p[1:]]
    return {w: 1 for w, ids in zip(words, model.encode(words)) if len(ids) == 1}


class TokenCounter:
    """Counts tokens of texts; agrees with encoding the whole text."""

    def __init__(self, model_bytes: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self.whole = whole_tokens(self.model)
        self.known = dict(self.whole)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if MARK in text:
            text = text.replace(MARK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            # the model puts one space before the text, and one before each word it encodes alone
            words = [s[1:] for s in SPACED.findall(" " + text)]
        else:
            words = text.split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            return sum(self._merged(w) if n is None else n for w, n in zip(words, found))
        return sum(found)

    def _merged(self, word: str) -> int:
        n = self.known.get(word)
        if n is None:
            if len(self.known) > len(self.whole) + REMEMBERED:
                self.known = dict(self.whole)
            n = self.known[word] = len(self.model.encode(word)) if word else 1
        return n


@lru_cache(maxsize=1)
def _counter(model_bytes: bytes) -> TokenCounter:
    return TokenCounter(model_bytes)


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of ``text`` as a long, without begin, end or padding tokens; 0 for NULL.

    The model file (under a megabyte) is read where the job is submitted and travels with the
    function, so executors need no copy of it.
    """
    with open(model_path, "rb") as f:
        model_bytes = f.read()

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_bytes)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, UTF-8 size, token count and whether the count is over ``limit``, one row per document.

    NULL and empty texts have no tokens. Repeated rows are counted each; other columns are ignored.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), model_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
