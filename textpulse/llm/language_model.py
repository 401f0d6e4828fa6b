"""Perplexity under a hierarchical Pitman-Yor language model.

Restaurants, from the top: a word's context is the word before it (the end mark before a text's
first word); each context has a restaurant, and all share a parent over the whole training
corpus. Above that stands a spelling model, itself a hierarchy: each context of two preceding
bytes has a restaurant, the contexts that end in the same byte share a parent, and those parents
share a root over bytes. So a word never seen still gets the probability of its spelling, and the
probabilities of all words and of the end mark (the empty word) sum to one.

Seating is sampled by Gibbs sweeps and predictive probabilities are averaged over the sweeps.
Spelling statistics fill a table of fixed size, so they are sampled where the job was
submitted; word statistics grow with the corpus and stay distributed. Documents are read in
groups. A group counts its distinct word pairs and deals them out in parts by a hash of the pair,
so a frequent word is spread over all parts; each part adds up its pairs over all groups. Words are
dealt out in ranges of their hash, one for each part. A sweep seats the pairs of each part, then
the words of each range; between the two travel sums and answers for the distinct words of a part,
packed as compressed arrays. A pair seen once has one table in every sample, so sweeps only visit
the pairs seen more often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.common import discard, hash_words, id_fold, mix, saved, utf8_values, words_of, written

SPACE = 32
# One restaurant per preceding byte and low five bits of the byte before it (a letter's identity).
CONTEXTS, SYMBOLS = 256 * 32, 256
DISCOUNTS, STRENGTH = (0.3, 0.5, 0.7), 1.0
BURN_IN, SAMPLES = 5, 5
WORD_BURN_IN, WORD_SAMPLES = 3, 3
CONTEXT_DISCOUNT = 0.75
GROUP_DOCUMENTS, PART_GROUPS = 4000, 2


def seat(customers: np.ndarray, new_mass: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Sample the number of tables that serve a dish to ``customers``.

    Customer i starts a table with odds ``new_mass`` against ``i - discount * tables``. The first
    sixteen are seated one by one, the rest in blocks of doubling size at the block's mean odds,
    rounded at random. The draw depends only on ``seeds``, so a repeated task repeats it.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated, block = 1, 1
    active = np.flatnonzero(customers > seated)
    while len(active):
        size = np.minimum(customers[active] - seated, block)
        new = new_mass[active]
        share = new / (new + np.maximum(seated + (size - 1) / 2 - discount * tables[active], 1e-9))
        draw = (mix(seeds[active] + np.uint64(seated)) >> np.uint64(11)) / float(1 << 53)
        tables[active] += np.minimum(np.floor(size * share + draw), size)
        seated += block
        block = 1 if seated < 16 else seated
        active = active[customers[active] > seated]
    return tables


def _stream(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the words' bytes, each followed by a space: context, symbol, and first position of each word."""
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    last = text[:-1]
    before = np.concatenate(([SPACE], text[:-2])).astype(np.uint8)
    before = np.where(last == SPACE, SPACE, before)
    starts = np.flatnonzero(last == SPACE)
    return last.astype(np.int64) * 32 + (before & 31), text[1:], starts


def spelling_counts(docs: DataFrame) -> DataFrame:
    """How often each byte follows each context (``cell``), with each distinct word of a batch counted once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CONTEXTS * SYMBOLS, np.int64)
        for batch in batches:
            words = {w: None for text in utf8_values(batch.column("text")) for w in words_of(text)}
            context, symbol, _ = _stream([*words, b""])
            cells += np.bincount(context * SYMBOLS + symbol, minlength=len(cells))
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "n"])

    return docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def spelling_model(cells: np.ndarray, counts: np.ndarray, seed: int = 1) -> np.ndarray:
    """Probability of each byte after each context, averaged over Gibbs samples of the seating."""
    context, symbol = cells // SYMBOLS, cells % SYMBOLS
    parent = context // 32 * SYMBOLS + symbol
    d2, d1, d0 = DISCOUNTS[2], DISCOUNTS[1], DISCOUNTS[0]
    low = np.full((256, SYMBOLS), 1 / SYMBOLS)
    root = np.full(SYMBOLS, 1 / SYMBOLS)
    tables2, tables1 = np.ones(len(cells)), np.ones((256, SYMBOLS))
    total = np.zeros((CONTEXTS, SYMBOLS), np.float32)
    ids = np.arange(256 * SYMBOLS, dtype=np.uint64)
    for sweep in range(BURN_IN + SAMPLES):
        salt = np.uint64((seed * 1000 + sweep) * 2**32)
        sums = np.bincount(context, tables2, CONTEXTS)
        tables2 = seat(counts, (STRENGTH + d2 * sums[context]) * low.ravel()[parent], d2, cells.astype(np.uint64) + salt)
        at_parent = np.bincount(parent, tables2, 256 * SYMBOLS).astype(np.int64)
        mass1 = (STRENGTH + d1 * tables1.sum(1, keepdims=True)) * root
        tables1 = seat(at_parent, mass1.ravel(), d1, ids + salt).reshape(256, SYMBOLS)
        at_root = tables1.sum(0).astype(np.int64)
        tables0 = seat(at_root, np.full(SYMBOLS, STRENGTH / SYMBOLS), d0, ids[:SYMBOLS] + salt)
        root = (at_root - d0 * tables0 + (STRENGTH + d0 * tables0.sum()) / SYMBOLS) / (at_root.sum() + STRENGTH)
        served = at_parent.reshape(256, SYMBOLS)
        low = (served - d1 * tables1 + (STRENGTH + d1 * tables1.sum(1, keepdims=True)) * root) / (served.sum(1, keepdims=True) + STRENGTH)
        if sweep >= BURN_IN:
            sums, all2 = np.bincount(context, tables2, CONTEXTS), np.bincount(context, counts, CONTEXTS)
            top = np.repeat(low, 32, axis=0) * ((STRENGTH + d2 * sums) / (all2 + STRENGTH))[:, None]
            top.ravel()[cells] += (counts - d2 * tables2) / (all2[context] + STRENGTH)
            total += top.astype(np.float32)
    return total / SAMPLES


def _pack(values: np.ndarray) -> bytes:
    """The values' bytes, compressed with the bytes of equal weight side by side."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T), 1)


def _unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    weights = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(weights.T).view(kind).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_sorted(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.cumsum(_unpack(packed, kind), dtype=kind)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part of each hash; parts are ranges, so sorted hashes have sorted parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _cuts(sorted_parts: np.ndarray, parts: int) -> list[tuple[int, slice]]:
    """The parts that occur, each with its place."""
    edges = np.searchsorted(sorted_parts, np.arange(parts + 1)).tolist()
    return [(i, slice(a, b)) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]


def _pair_keys(word: np.ndarray, previous: np.ndarray) -> np.ndarray:
    return mix(word + mix(previous ^ np.uint64(0x9E3779B97F4A7C15)))


class GroupTokens:
    """The tokens of a group of texts: its distinct words by hash, and its distinct pairs by part.

    A pair is a token and the one before it. The end mark closes every text, so it also stands
    before the first word of the next.
    """

    def __init__(self, texts: list[bytes], parts: int, spelled: bool = False):
        hashes, sizes, words = [], [], {}
        for text in texts:
            found = [*words_of(text), b""]
            if spelled:
                words.update(dict.fromkeys(found))
            hashes.append(hash_words(found, len(found)))
            sizes.append(len(found))
        self.sizes, self.words = np.array(sizes), list(words)
        self.known, self.word_of_token = np.unique(np.concatenate(hashes), return_inverse=True)
        end = np.searchsorted(self.known, hash_words([b""], 1))
        pairs, place = np.unique(np.concatenate((end, self.word_of_token[:-1])) * len(self.known) + self.word_of_token, return_inverse=True)
        previous, word = np.divmod(pairs, len(self.known))
        part = _part(_pair_keys(self.known[word], self.known[previous]), parts)
        order = np.argsort(part, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.word, self.previous, self.part, self.pair_of_token = word[order], previous[order], part[order], rank[place]


def _rows(rows: list[dict], schema: str) -> pa.Table:
    """A table of the rows, with NULL where a row lacks a column."""
    kinds = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    return pa.Table.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))]))


CELLS = "part long, bucket long, names binary, word binary, previous binary, n binary, known binary, uses binary, spelling binary"
COUNTS = "part long, bucket long, range long, pairs binary, places binary, names binary, word binary, previous binary, n binary, served binary, tables binary, known binary, uses binary, spelling binary"
SAMPLED = (("base", np.float32), ("tables", np.int64))
ANSWERS = "bucket long, part long, range long, kept binary, uses binary, spelling binary, samples array<binary>"
SUMS = "range long, part long, names binary, served binary, tables binary"
WORDS = "range long, known binary, uses binary, spelling binary, served binary, tables binary"
SAMPLE_ROWS = "range long, part long, base binary, tables binary, spelling binary, customers double, parents double"


def _group_counts(docs: DataFrame, spelling: np.ndarray, parts: int) -> DataFrame:
    """For each document group and part: its pairs with their uses in training, its words with uses and spelling."""
    log_spelling = np.log(spelling)

    def count(table: pa.Table) -> pa.Table:
        group = GroupTokens(utf8_values(table.column("text")), parts, spelled=True)
        used = np.repeat(table.column("train").to_numpy(), group.sizes)
        context, symbol, starts = _stream(group.words)
        spelled = np.empty(len(group.known), np.float32)
        spelled[np.searchsorted(group.known, hash_words(group.words, len(group.words)))] = np.add.reduceat(log_spelling[context, symbol].astype(np.float64), starts)
        n = np.bincount(group.pair_of_token, used).astype(np.int64)
        uses = np.bincount(group.word_of_token, used).astype(np.int64)
        bucket, cells = table.column("bucket")[0].as_py(), {}
        for part, at in _cuts(group.part, parts):
            own, place = np.unique(np.concatenate((group.word[at], group.previous[at])), return_inverse=True)
            word, previous = np.split(place.astype(np.int32), 2)
            cells[part] = {"names": _pack_sorted(group.known[own]), "word": _pack(word), "previous": _pack(previous), "n": _pack(n[at])}
        for part, at in _cuts(_part(group.known, parts), parts):
            cells.setdefault(part, {}).update(known=_pack_sorted(group.known[at]), uses=_pack(uses[at]), spelling=_pack(spelled[at]))
        return _rows([{"part": part, "bucket": bucket, **cell} for part, cell in cells.items()], CELLS)

    return docs.groupBy("bucket").applyInArrow(count, CELLS)


def _sums(names: np.ndarray, word: np.ndarray, previous: np.ndarray, tables: np.ndarray, parts: int) -> list[dict]:
    """For each range of words: tables that serve each word, and tables in its own restaurant."""
    served, own = (np.bincount(x, tables, len(names)).astype(np.int64) for x in (word, previous))
    return [{"range": i, "names": _pack_sorted(names[at]), "served": _pack(served[at]), "tables": _pack(own[at])} for i, at in _cuts(_part(names, parts), parts)]


def _whole_counts(groups: DataFrame, parts: int) -> DataFrame:
    """The groups' counts added up, in four kinds of rows.

    - with ``pairs`` or ``places``: where a group finds its pairs (0: not in training, 1: seen once,
      others from 2 on) and its words;
    - with ``n``: the part's pairs seen more than once, as places in ``names``;
    - with ``served``: sums of the part's pairs seen once, for each range of words;
    - with ``known``: the words of the range.
    """

    def add(table: pa.Table) -> pa.Table:
        cells = table.to_pylist()
        part, out = cells[0]["part"], []
        held = [c for c in cells if c["names"]]
        if held:
            word, previous, n = [], [], []
            for cell in held:
                names = _unpack_sorted(cell["names"])
                word.append(names[_unpack(cell["word"], np.int32)])
                previous.append(names[_unpack(cell["previous"], np.int32)])
                n.append(_unpack(cell["n"]))
            ends = np.cumsum([len(x) for x in n])[:-1]
            word, previous, n = map(np.concatenate, (word, previous, n))
            _, first, place = np.unique(_pair_keys(word, previous), return_index=True, return_inverse=True)
            total = np.bincount(place, n, len(first)).astype(np.int64)
            often, once = np.flatnonzero(total > 1), first[total == 1]
            code = np.minimum(total, 1).astype(np.int32)
            code[often] = np.arange(2, len(often) + 2)
            out += [{"part": part, "bucket": cell["bucket"], "pairs": _pack(x)} for cell, x in zip(held, np.split(code[place], ends))]
            for kind, chosen in (("often", first[often]), ("once", once)):
                names, at = np.unique(np.concatenate((word[chosen], previous[chosen])), return_inverse=True)
                words, contexts = np.split(at, 2)
                if kind == "often":
                    out.append({"part": part, "names": _pack_sorted(names), "word": _pack(words.astype(np.int32)), "previous": _pack(contexts.astype(np.int32)), "n": _pack(total[often])})
                else:
                    out += _sums(names, words, contexts, np.ones(len(chosen)), parts)
        held = [c for c in cells if c["known"]]
        if held:
            lists = [_unpack_sorted(c["known"]) for c in held]
            known, first, place = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
            uses = np.bincount(place, np.concatenate([_unpack(c["uses"]) for c in held])).astype(np.int64)
            spelling = np.concatenate([_unpack(c["spelling"], np.float32) for c in held])[first]
            out.append({"range": part, "known": _pack_sorted(known), "uses": _pack(uses), "spelling": _pack(spelling)})
            out += [{"range": part, "bucket": c["bucket"], "places": _pack_sorted(x)} for c, x in zip(held, np.split(place, np.cumsum([len(x) for x in lists])[:-1]))]
        return _rows(out, COUNTS)

    return groups.groupBy("part").applyInArrow(add, COUNTS)


def _add_sums(known: np.ndarray, sums: list[dict]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sums of parts by word of the range: tables that serve it and tables of its own, and where each part's words are."""
    served, tables = np.zeros((2, len(known)), np.int64)
    places = [np.searchsorted(known, _unpack_sorted(x["names"])) for x in sums]
    for at, x in zip(places, sums):
        served[at] += _unpack(x["served"])
        tables[at] += _unpack(x["tables"])
    return served, tables, places


def _whole_words(counts: DataFrame) -> DataFrame:
    """The words of each range, with the tables of the pairs seen once, which no sample changes."""

    def add(words: pa.Table, sums: pa.Table) -> pa.Table:
        rows = words.to_pylist()
        for row in rows:
            served, tables, _ = _add_sums(_unpack_sorted(row["known"]), sums.to_pylist())
            row |= {"served": _pack(served), "tables": _pack(tables)}
        return _rows(rows, WORDS)

    words = counts.where("known is not null").select("range", "known", "uses", "spelling")
    once = counts.where("served is not null").select("range", "names", "served", "tables")
    return words.groupBy("range").cogroup(once.groupBy("range")).applyInArrow(add, WORDS)


class WordSeating:
    """Gibbs sweeps over the word restaurants: one for each preceding word, and their parent.

    A sample gives for each word ``base`` (its customers at the parent less the discount of its
    tables there) and ``tables`` (of the word's own restaurant, as a context). A pair's tables
    follow from its count and the sample before, so they are drawn again where they are needed and
    never stored.
    """

    def __init__(self, discounts: tuple[float, float], parts: int):
        self.discounts, self.parts = discounts, parts
        self.totals: list[tuple[float, float]] = []  # per sample: customers and tables of the parent
        self.samples: list[DataFrame] = []  # the last ones: words by range, and the answers to each part
        self.paths: list[str] = []  # where they are stored

    def new_word(self, sample: int) -> float:
        """Probability that the parent passes a customer on to the spelling model."""
        customers, tables = self.totals[sample]
        return (STRENGTH + self.discounts[1] * tables) / (customers + STRENGTH)

    def parent(self, sample: int, base: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        """Probability of words at the parent."""
        return base / (self.totals[sample][0] + STRENGTH) + self.new_word(sample) * np.exp(spelling.astype(np.float64))

    def pair_tables(self, sample: int, pairs: dict, answers: list[dict]) -> tuple[np.ndarray, ...]:
        """Names, words, contexts and tables of a part's pairs in a sample; ``answers`` are of the sample before."""
        names, n = _unpack_sorted(pairs["names"]), _unpack(pairs["n"])
        word, previous = (_unpack(pairs[c], np.int32) for c in ("word", "previous"))
        if not sample or not len(n):
            return names, word, previous, np.ones(len(n))
        answers = sorted(answers, key=lambda x: x["range"])
        base, tables, spelling = (np.concatenate([_unpack(x[c], kind) for x in answers if x[c]]) for c, kind in (("base", np.float32), ("tables", np.int64), ("spelling", np.float32)))
        child = self.discounts[0]
        new = (STRENGTH + child * tables)[previous] * self.parent(sample - 1, base, spelling)[word]
        return names, word, previous, seat(n, new, child, mix(_pair_keys(names[word], names[previous]) + np.uint64(sample)))

    def settle(self, words: dict, sums: list[dict]) -> list[dict]:
        """One more sample of a range's words, and what each part asked about them."""
        sample, top = len(self.totals), self.discounts[1]
        known, spelling = _unpack_sorted(words["known"]), _unpack(words["spelling"], np.float32)
        served, tables, places = _add_sums(known, sums)
        served, tables = served + _unpack(words["served"]), tables + _unpack(words["tables"])
        above = np.minimum(served, 1)
        if sample:
            above = seat(served, (STRENGTH + top * self.totals[-1][1]) * np.exp(spelling.astype(np.float64)), top, mix(known + np.uint64(sample)))
        base = (served - top * above).astype(np.float32)
        own = {"range": words["range"], "base": _pack(base), "tables": _pack(tables), "customers": float(served.sum()), "parents": float(above.sum())}
        return [own, *[{"range": words["range"], "part": x["part"], "base": _pack(base[at]), "tables": _pack(tables[at]), "spelling": None if sample else _pack(spelling[at])} for x, at in zip(sums, places)]]

    def sweep(self, pairs: DataFrame, words: DataFrame, spelled: DataFrame | None) -> None:
        """Draw one more sample; the first has one table for each pair.

        Only the first sample tells the parts how their words are spelled; later sweeps get that as ``spelled``.
        """
        sample = len(self.totals)

        def seat_pairs(pairs: pa.Table, answers: pa.Table) -> pa.Table:
            rows = []
            for row in pairs.to_pylist():
                rows += [{**x, "part": row["part"]} for x in _sums(*self.pair_tables(sample, row, answers.to_pylist()), self.parts)]
            return _rows(rows, SUMS)

        def seat_words(words: pa.Table, sums: pa.Table) -> pa.Table:
            return _rows([x for row in words.to_pylist() for x in self.settle(row, sums.to_pylist())], SAMPLE_ROWS)

        samples, self.samples = self.samples, []  # tables of the session don't travel with the functions
        answers = samples[-1].where("part is not null").select("part", "range", "base", "tables").unionByName(spelled, allowMissingColumns=True) if samples else pairs.limit(0)
        sums = pairs.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(seat_pairs, SUMS)
        self.paths.append(written(words.groupBy("range").cogroup(sums.groupBy("range")).applyInArrow(seat_words, SAMPLE_ROWS), "language-model"))
        new = words.sparkSession.read.schema(SAMPLE_ROWS).parquet(self.paths[-1])
        self.totals.append(tuple(float(x or 0) for x in new.agg(F.sum("customers"), F.sum("parents")).first()))
        self.samples = [*samples, new][-WORD_SAMPLES - 1 :]
        if len(self.paths) > len(self.samples):  # the averages don't read the oldest any more
            discard(words.sparkSession, self.paths.pop(0))

    def log_probabilities(self, kept: np.ndarray, word: np.ndarray, previous: np.ndarray, known: dict[str, np.ndarray]) -> np.ndarray:
        """log10 probability of each pair's word after the previous one, averaged over the last samples.

        ``kept`` is the pair's count less the discount of its mean tables. ``known`` holds ``uses``,
        ``spelling`` and ``samples`` (base and tables in turn) of words, ``word`` and ``previous`` places in it.
        """
        customers = known["uses"] + STRENGTH
        mean, fresh = kept / customers[previous], np.zeros(len(customers))
        for k in range(WORD_SAMPLES):
            sample = len(self.totals) - WORD_SAMPLES + k
            base, tables = known["samples"][2 * k : 2 * k + 2]
            passed_on = (STRENGTH + self.discounts[0] * tables) / customers / WORD_SAMPLES
            mean += passed_on[previous] * self.parent(sample, base, known["spelling"])[word]
            fresh += passed_on * self.new_word(sample)
        # an unseen word of thousands of bytes underflows as a product; its logarithm does not
        unseen = known["spelling"].astype(np.float64)[word] + np.log(fresh)[previous]
        return np.where(known["uses"][word] > 0, np.log(np.maximum(mean, 1e-300)), unseen) / math.log(10)


def _discount(once: int, twice: int) -> float:
    return min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.5


def _word_totals(words: DataFrame) -> tuple[int, int, int, int]:
    """Training tokens, distinct words among them, and words used once and twice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = [_unpack(x) for x in batch.column("uses").to_pylist()]
            found = [[int(f(x)) for x in uses] for f in (np.sum, np.count_nonzero, lambda x: np.sum(x == 1), lambda x: np.sum(x == 2))]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["total", "types", "once", "twice"])

    sums = words.select("uses").mapInArrow(count, "total long, types long, once long, twice long")
    return tuple(int(x or 0) for x in sums.agg(*map(F.sum, sums.columns)).first())


def score_documents(docs: DataFrame, held_out_fold: int = 1, folds: int = 5) -> DataFrame:
    """log10 probability of every whole text, learned from the documents outside one fold.

    Returns per document: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end mark),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one-half
    unigram model) and ``score`` (this model). Perplexity is ``10 ** (-score / n_tokens)``.
    NULL and empty texts are a single end mark; repeated rows count each; other columns are left
    out; with no training document every probability comes from the untrained spelling model.
    """
    n_groups = max(1, math.ceil(docs.count() / GROUP_DOCUMENTS))
    parts = math.ceil(n_groups / PART_GROUPS)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.coalesce(id_fold(F.col("doc_id"), folds) == held_out_fold, F.lit(False)).alias("held_out"))
    cells = spelling_counts(docs.where("not held_out")).toPandas()
    spelling = spelling_model(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.int64))

    grouped = docs.select("doc_id", "text", (~F.col("held_out")).cast("double").alias("train"), F.pmod(F.xxhash64("doc_id"), F.lit(n_groups)).alias("bucket"))
    counts = saved(_whole_counts(_group_counts(grouped, spelling, parts), parts), "language-model")
    pairs = counts.where("n is not null").select("part", "names", "word", "previous", "n")
    words = saved(_whole_words(counts), "language-model")
    total, types, n_once, n_twice = _word_totals(words)

    seating = WordSeating((CONTEXT_DISCOUNT, _discount(n_once, n_twice)), parts)
    spelled = None
    for _ in range(1 + WORD_BURN_IN + WORD_SAMPLES):
        seating.sweep(pairs, words, spelled)
        if spelled is None:
            spelled = saved(seating.samples[0].where("part is not null").select("part", "range", "spelling"), "language-model")
    samples, seating.samples = seating.samples, []

    def answer_pairs(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.to_pylist()
        own = next(x for x in held if x["n"])
        first = len(seating.totals) - WORD_SAMPLES
        drawn = [seating.pair_tables(first + k, own, [x for x in held if x["sample"] in (k, -1)])[-1] for k in range(WORD_SAMPLES)]
        kept = np.concatenate(([0, 1 - CONTEXT_DISCOUNT], _unpack(own["n"]) - CONTEXT_DISCOUNT * np.mean(drawn, 0))).astype(np.float32)
        return _rows([{"bucket": x["bucket"], "part": x["part"], "kept": _pack(kept[_unpack(x["pairs"], np.int32)])} for x in asked.to_pylist()], ANSWERS)

    def answer_words(asked: pa.Table, words: pa.Table) -> pa.Table:
        words = sorted(words.to_pylist(), key=lambda x: x["sample"])
        uses, spelled = _unpack(words[0]["uses"]), _unpack(words[0]["spelling"], np.float32)
        drawn = [_unpack(x[c], kind) for x in words[1:] for c, kind in SAMPLED]
        rows = []
        for x in asked.to_pylist():
            at = _unpack_sorted(x["places"], np.int64)
            rows.append({"bucket": x["bucket"], "range": x["range"], "uses": _pack(uses[at]), "spelling": _pack(spelled[at]), "samples": [_pack(s[at]) for s in drawn]})
        return _rows(rows, ANSWERS)

    held = pairs.unionByName(spelled.withColumn("sample", F.lit(-1)), allowMissingColumns=True)
    known_words = words.select("range", "uses", "spelling", F.lit(-1).alias("sample"))
    for k in range(WORD_SAMPLES):
        told = samples[k].where("part is not null").select("part", "range", "base", "tables", F.lit(k).alias("sample"))
        held = held.unionByName(told, allowMissingColumns=True)
        known_words = known_words.unionByName(samples[k + 1].where("part is null").select("range", "base", "tables", F.lit(k).alias("sample")), allowMissingColumns=True)
    values = counts.where("pairs is not null").select("part", "bucket", "pairs").groupBy("part").cogroup(held.groupBy("part")).applyInArrow(answer_pairs, ANSWERS).unionByName(
        counts.where("places is not null").select("range", "bucket", "places").groupBy("range").cogroup(known_words.groupBy("range")).applyInArrow(answer_words, ANSWERS))

    def add_up(texts: pa.Table, values: pa.Table) -> pa.Table:
        group = GroupTokens(utf8_values(texts.column("text")), parts)
        values = values.to_pylist()
        kept = np.concatenate([_unpack(x["kept"], np.float32) for x in sorted((x for x in values if x["kept"]), key=lambda x: x["part"])])
        ranges = sorted((x for x in values if x["uses"]), key=lambda x: x["range"])
        joined = lambda get, kind: np.concatenate([_unpack(get(x), kind) for x in ranges])
        known = {"uses": joined(lambda x: x["uses"], np.int64), "spelling": joined(lambda x: x["spelling"], np.float32)}
        known["samples"] = [joined(lambda x, i=i: x["samples"][i], kind) for i, (_, kind) in enumerate(SAMPLED * WORD_SAMPLES)]
        score = seating.log_probabilities(kept, group.word, group.previous, known)[group.pair_of_token]
        uses = known["uses"][group.word_of_token]
        starts = np.concatenate(([0], np.cumsum(group.sizes)[:-1]))
        return pa.table({
            "doc_id": texts.column("doc_id"),
            "held_out": pa.array(texts.column("train").to_numpy() == 0),
            "n_tokens": group.sizes.astype(np.int64),
            "n_known": np.add.reduceat((uses > 0).astype(np.int64), starts),
            "base_sum": np.add.reduceat(np.log10(uses + 0.5), starts),
            "score": np.add.reduceat(score, starts),
        })

    summed = grouped.groupBy("bucket").cogroup(values.groupBy("bucket")).applyInArrow(
        add_up, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_sum double, score double")
    floor = math.log10(total + 0.5 * (types + 1))
    return summed.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), (F.col("base_sum") - F.col("n_tokens") * floor).alias("base_score"), "score")
