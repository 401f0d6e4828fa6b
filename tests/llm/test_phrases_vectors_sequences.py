"""Phrases, whitened vectors and packed sequences against brute force and exact round trips, odd rows included."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textpulse.llm.collocations import find_collocations, sort_suffixes, unpacked
from textpulse.llm.packing import WordEncoder, pack_pieces, place, token_pieces, training_sequences
from textpulse.llm.whitening import plane_moments, whiten

WORDS = "salt lake city north gate old river stone bridge light".split()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: frequent phrases, one pair that starts a third of all phrases, and odd rows."""
    rng = np.random.default_rng(8)
    rows = []
    for i in range(160):
        words = []
        for j in rng.integers(0, len(WORDS), 60):
            words += ["Hot", "pair", f"x{rng.integers(0, 40)}"] if j < 4 else ["salt", "lake", "city"] if j == 4 else [WORDS[j] + rng.choice(["", ",", ".", "\n", ""])]
        rows.append((i, " ".join(words), ["en", "de", None][i % 3]))
    return [*rows, rows[0], (900, None, "en"), (901, "", None), (902, " \t ..;\r\n ", "de"), (903, "ÉTÉ é\x00b  x " * 40, "fr"), (904, "again " * 30_000, "fr")]


def phrases_by_count(rows, least, top=2000):
    uses, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\n-\r]", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())):
            words = re.findall(rb"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                uses.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {p: n for p, n in uses.items() if len(p) > 2 and n >= least}
    inside = {(p[0], *p[i : i + m]) for p, n in frequent.items() for m in range(2, len(p) - 1) for i in range(1, len(p) - m + 1) if 100 * n >= 80 * uses[(p[0], *p[i : i + m])]}
    listed = defaultdict(list)
    for p, a in frequent.items():
        if p not in inside:
            cuts = [(uses[p[: k + 1]], uses[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            listed[p[0]].append((-score, -a, b" ".join(p[1:]), l, r))
    return sorted((lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for lang, found in listed.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("part_bytes", [10_000_000, 20_000])
def test_phrases_equal_plain_counts(spark, texts, part_bytes):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string").withColumns({"word": F.lit(1), "hash": F.lit("x"), "n": F.lit(2.0)}).repartition(5)
    assert sorted(map(tuple, find_collocations(docs, part_bytes=part_bytes).collect())) == phrases_by_count(texts, 30)
    assert sorted(map(tuple, find_collocations(docs, least=5, top=7, part_bytes=part_bytes).collect())) == phrases_by_count(texts, 5, 7)


def test_phrases_of_nothing(spark, texts):
    docs = spark.createDataFrame(texts[-4:-1], "doc_id long, text string, lang string")
    assert find_collocations(docs.limit(0)).count() == find_collocations(docs.where("doc_id < 903")).count() == 0


def test_quicksort_counts_each_phrase_once():
    words = np.random.default_rng(2).integers(0, 5, (4, 3000)).astype(np.int32)
    for i in range(1, 4):
        words[i][words[i - 1] == 0] = 0
    uses = np.random.default_rng(3).integers(1, 4, 3000)
    want = Counter()
    for column, n in zip(words.T.tolist(), uses.tolist()):
        for size in range(2, 5):
            if all(column[:size]):
                want[tuple(column[:size])] += n
    found = [(tuple(words[:size, row].tolist()), n) for row, size, n in sort_suffixes(words, uses, 30, 1)]
    assert len(found) == len(set(found)) and dict(found) == {p: n for p, n in want.items() if n >= 30}
    assert dict((tuple(words[:size, row].tolist()), n) for row, size, n in sort_suffixes(words, uses, 30, 5)) == dict(want)


def test_unpacking_suffixes_needs_little_more_than_their_size():
    rng, rows, want = np.random.default_rng(4), [], []
    for i in range(40):
        known = np.sort(rng.choice(np.arange(1, 90_000, dtype=np.uint64), 5000, replace=False))
        at = rng.integers(0, 5000, (4, 20_000)).astype(np.int32)
        rows.append({"depth": 1 + i % 2, "known": known.tobytes(), "words": at.tobytes(), "uses": np.full(20_000, i, np.int32).tobytes()})
        want += [known[at]] if i % 2 == 0 else []
    part = pa.Table.from_pylist(rows)
    tracemalloc.start()
    known, words, uses = unpacked(part, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (known[words] == np.concatenate(want, 1)).all() and uses.tolist() == np.repeat(np.arange(0, 40, 2), 20_000).tolist()
    assert peak < 1.5 * part.nbytes / 2


def test_bit_planes_give_exact_products():
    for spread in (1, 60, 2**40):
        x = np.random.default_rng(1).integers(-spread, spread + 1, (777, 5))
        sums, cross = plane_moments(x)
        exact = x.astype(object)
        assert sums == exact.sum(0).tolist()
        assert all(cross[i][j] == (exact[:, i] * exact[:, j]).sum() for i in range(5) for j in range(i, 5))


def test_whitened_vectors_are_unrelated(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((600, 6)) @ rng.standard_normal((6, 8)) * 0.5).astype(np.float32)  # two directions hold rounding only
    odd = [None, [], [float("nan")] * 8, [float("inf")] * 8, [None] * 8, [1.0] * 7]
    rows = [*[(i, v.tolist()) for i, v in enumerate(x)], (3, x[3].tolist()), *[(1000 + i, v) for i, v in enumerate(odd)]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"n": F.lit("x"), "component": F.lit(None)}).repartition(4)
    found = whiten(vectors).toPandas()
    kept = np.floor(64 * np.array([v for i, v in rows if i < 1000], float)).astype(np.int64)
    n = len(kept)
    assert len(found) == n * 8 and set(found["n"]) == {n}
    far = ((n * kept - kept.sum(0)) ** 2).sum(1).tolist()
    assert sorted(zip([i for i, _ in rows if i < 1000], far)) == sorted(found.query("component == 1")[["vec_id", "deviation"]].itertuples(index=False, name=None))
    table = found[found["vec_id"] != 3].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(table.T, bias=True) - np.eye(8)).max() < 0.02 and found["identity_error"].max() < 1e-9
    values = np.sort(np.linalg.eigvalsh(np.cov(kept.T, bias=True)))[::-1]
    assert np.allclose(found.groupby("component")["explained"].first(), values / values.sum(), rtol=1e-6)


def test_vectors_without_spread_or_rows(spark):
    vectors = spark.createDataFrame([(i, [1.0, 1e30 if i else -1e30, float(i)]) for i in range(5)], "vec_id int, embedding array<double>")
    wide = whiten(vectors).toPandas()
    assert wide["deviation"].isna().all() and set(wide["component"]) == {1}  # the third entry's spread is lost beside the second's
    assert whiten(vectors.limit(0)).count() == whiten(vectors.limit(1)).count() == whiten(vectors.where("vec_id > 9")).count() == 0


TOKENIZER = "word_bpe_49k.json"
ODD_TEXTS = [None, "", "   ", "two  spaces ", "It's<|endoftext|> 'twas ΑΣ ΟΔΟΣ", "é ́x   y\n\tz", "long " * 5000, "x" * 9000, "same words", "same words"]


@pytest.mark.parametrize("file", [TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_hold_the_tokens_of_whole_texts(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id int, text string").withColumn("ids", F.lit(1)).repartition(3)
    library = Tokenizer.from_file(path)
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(ODD_TEXTS)}
    found = defaultdict(list)
    for row in token_pieces(docs, path).orderBy("doc_id", "piece").collect():
        assert (row["piece"] * 2048, row["length"]) == (row["start"], len(row["ids"]) // 4) and row["start"] == len(found[row["doc_id"]])
        found[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    assert found == want


def test_new_words_are_encoded_once(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    sent, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.extend(texts) or encode(texts))
    letters = str.maketrans("0123456789", "abcdefghij")
    words = [f"{i:06}".translate(letters) for i in range(700_000)]  # made up
    first = encoder.encode([" ".join(words)])
    sent.clear()
    assert encoder.encode([" ".join(words[:1000]), "aaaaaa, newword."]) == encode([" ".join(words[:1000]), "aaaaaa, newword."])
    assert {w for text in sent for w in text.split()} == {",", "newword", "."} and first == encode([" ".join(words)])


def test_sequences_hold_every_piece_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = spark.createDataFrame([(i % 7, t) for i, t in enumerate(ODD_TEXTS * 3)], "doc_id int, text string")
    sequences = [(r["length"], r["ids"]) for r in training_sequences(docs, path, 512).collect()]
    assert all(n <= 512 and len(ids) == 4 * n for n, ids in sequences)
    pieces = [bytes(r["ids"]) for r in token_pieces(docs, path, 512).select("ids").collect()]
    assert sum(n for n, _ in sequences) == sum(map(len, pieces)) // 4
    whole = b"".join(ids for _, ids in sequences)
    assert all(p in whole for p in pieces)
    assert training_sequences(docs.limit(0), path).count() == 0


def test_packing_wastes_little_and_leaves_no_gap(spark):
    lengths = np.minimum(np.random.default_rng(6).gamma(1.5, 400, 20_000).astype(np.int64) + 1, 2048)
    sequence, offset = place(lengths, 2048)
    assert len(set(sequence.tolist())) <= lengths.sum() / 2048 * 1.001 + 1
    rows = spark.createDataFrame([(None, int(n), "x") for n in lengths[:500]], "doc_id long, length long, offset string")
    by_sequence = defaultdict(list)
    for row in pack_pieces(rows).collect():
        by_sequence[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *[n for _, n in parts[:-1]]]).tolist() and sum(parts[-1]) <= 2048
    with pytest.raises(ValueError):
        place(np.array([2049]), 2048)
