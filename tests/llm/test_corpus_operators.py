"""The corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from textpulse.llm import language_model
from textpulse.llm.common import words_of
from textpulse.llm.contamination import find_leaks
from textpulse.llm.language_model import WordSeating, _pack, _pack_sorted, _unpack, score_documents
from textpulse.llm.mixing import mix_sources
from textpulse.llm.near_copies import near_copies
from textpulse.llm.near_vectors import near_vectors
from textpulse.llm.personal_data import find_personal_data
from textpulse.llm.shards import pack, shard_documents
from textpulse.llm.token_counts import count_tokens
from textpulse.llm.tool_chats import format_tool_chats
from textpulse.llm.toxicity import score_toxicity

WORDS = "river stone cloud amber night paper glass wheel north field lamp salt crane drift ember frost".split()


def prose(seed: int, size: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, len(WORDS), size), rng.integers(0, 9, size)))


# Made up for the tests: copies, near copies, repeated rows, NULL, empty, spaces, very long, other scripts.
BASE = prose(1, 60)
TEXTS = [BASE, BASE, BASE.replace(BASE.split()[0], "changed", 1), prose(2, 60), None, "", "  two  spaces ", "one", "▁é😀\n\ttab", prose(3, 30_000), BASE.upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else f"s{i % 2}", 0, 7.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, source string, n long, score double").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_personal_data_equals_plain_rules(spark):
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in match.split(".")), "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    # Personal data made up for the test.
    texts = [None, "", "a@b.c_d@e.f é😀 x@y.zz", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4", "4111 1111 1111 1111 +1 (988) 555-2485", "x" * 50_000, "x@" + "a." * 9000 + "b", "7" * 20_000, "call 555-123-4567 or 555-123-4568"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(df).collect():
        found = sorted((m.start(), n, f"{k}:{m.start()}:{m.end()}") for n, k in enumerate(rules) for m in re.finditer(rules[k], texts[row["doc_id"]] or "") if valid(k, m[0]))
        listed = ",".join(x for *_, x in found)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row["spans"].split(","))
        assert row["n_card"] == sum(x.startswith("card") for *_, x in found)
    assert find_personal_data(df.limit(0)).count() == 0


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 16))
    x = (centres[rng.integers(0, 6, 300)] + rng.standard_normal((300, 16)) * 0.27).astype(np.float32)
    x[10:40] = x[10]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(300 + i, v, 1) for i, v in enumerate(odd)] + [(400, x[0].tolist(), None)]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    assert near.sum() > 1000
    first = np.arange(300)
    for _ in range(300):
        first = np.array([first[n].min() for n in near])
    assert [got[i]["n_links"] for i in range(300)] == (near.sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(300)] == first.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (*range(300, 306), 400))


def test_near_copies(docs, none):
    got = by_id(near_copies(docs, shingle=4), "component_id", "kept", "n_shingles")
    assert {i for i, (c, _, _) in got.items() if c == 0} == {0, 1, 2, 10}
    assert all(got[i][:2] == (i, True) for i in (0, 3, 4, 5, 6, 7, 8, 9))
    assert got[4][2] == got[5][2] == 0 and got[7][2] == 1
    assert near_copies(none).count() == 0


def test_many_near_copies_form_one_group(spark):
    words = prose(8, 200).split()
    texts = [" ".join([*words[:i], f"edit{i}", *words[i + 1 :]]) for i in range(0, 200)] + [prose(100 + i, 150) for i in range(50)]
    got = by_id(near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "component_id")
    assert {got[i][0] for i in range(200)} == {0} and all(got[i][0] == i for i in range(200, 250))


def test_texts_under_one_id_are_judged_each(spark):
    # Id 1 has a near copy of document 0 and a text of its own, id 2 two different texts, id 3 the same text twice.
    near = BASE.replace(BASE.split()[-1], "changed")
    rows = [(0, BASE), (1, near), (1, prose(11, 60)), (2, prose(12, 60)), (2, prose(13, 60)), (3, prose(14, 60)), (3, prose(14, 60)), (None, "no id")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    texts = sorted(r["text"] for r in kept)
    assert len(texts) == 6 and {BASE, near} & set(texts) and set(texts) >= {t for _, t in rows[2:]}


def test_token_counts_equal_the_library(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = by_id(count_tokens(docs, path), "n_tokens", "over_limit")
    for i, text in enumerate(TEXTS):
        n = len(model.encode(text or ""))
        assert got[i] == (n, n > 4096)
    assert count_tokens(none, path).count() == 0


def test_language_model_beats_unigrams_on_held_out_texts(spark, docs, none):
    texts = [(i, " ".join(np.random.default_rng(i).choice(("the old river ran north and the lamp was out" if i % 2 else "la noche es clara de sal y la piedra de mar").split(), 80))) for i in range(300)]
    rows = score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    held = [r for r in rows if r["held_out"]]
    assert {r["doc_id"] for r in held} == {i for i, _ in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert all(r["n_tokens"] == 81 and r["score"] < 0 for r in rows)
    odd = score_documents(docs).collect()
    assert len(odd) == len(TEXTS) + 1 and all(np.isfinite(r["score"]) for r in odd)
    assert score_documents(none).count() == 0


def test_language_model_learns_which_word_follows_which(spark):
    # Sixty equally frequent words, each always followed by the same one: only the preceding word tells.
    ring = [f"{w}{i}" for i in range(4) for w in WORDS[:15]]
    texts = [(i, " ".join(ring[(i * 7 + k) % 60] for k in range(50))) for i in range(400)]
    held = [r for r in score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect() if r["held_out"]]
    tokens = sum(r["n_tokens"] for r in held)
    assert 10 ** (-sum(r["base_score"] for r in held) / tokens) > 50
    assert 10 ** (-sum(r["score"] for r in held) / tokens) < 2


def test_word_model_averages_its_samples():
    seating = WordSeating((0.75, 0.5), 1)
    seating.totals = [(10.0, 5.0)] * 7
    one = np.array([0])
    facts = lambda *samples: {"uses": np.array([3]), "spelling": np.array([-5.0], np.float32), "samples": [np.array([x]) for pair in samples for x in pair]}
    score = lambda *samples: 10 ** seating.log_probabilities(np.array([0.25]), one, one, facts(*samples))[0]
    # The mean of three equal samples is one of them; a mix lies at the mean of its samples.
    a, b = (2.5, 2), (8.5, 9)
    assert score(a, a, b) == pytest.approx((2 * score(a, a, a) + score(b, b, b)) / 3)


def test_words_are_seated_with_the_sums_of_all_parts():
    seating = WordSeating((0.75, 0.5), 1)
    seating.totals = [(10.0, 5.0)]
    known, count = np.array([7, 8, 9], np.uint64), lambda *x: _pack(np.array(x))
    words = {"range": 0, "known": _pack_sorted(known), "spelling": _pack(np.full(3, -5, np.float32)), "served": count(1, 0, 0), "tables": count(0, 2, 0)}
    sums = [{"part": i, "names": _pack_sorted(known[i:]), "served": count(*[40] * (3 - i)), "tables": count(*[1] * (3 - i))} for i in (0, 1)]
    own, *answers = seating.settle(words, sums)
    assert own["customers"] == 41 + 80 + 80 and 3 <= own["parents"] <= own["customers"]
    assert _unpack(own["tables"]).tolist() == [1, 4, 2]
    assert [_unpack(x["tables"]).tolist() for x in answers] == [[1, 4, 2], [4, 2]]


def test_unigram_columns_and_contexts_equal_plain_counts(spark, docs, monkeypatch):
    # Several groups and parts, so that counts are added up and answered across them.
    monkeypatch.setattr(language_model, "GROUP_DOCUMENTS", 2)
    rows = docs.select("doc_id", "text").collect()
    tokens = {r["doc_id"]: [*words_of((r["text"] or "").encode()), b""] for r in rows}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    uses = Counter(w for r in rows if not held[r["doc_id"]] for w in tokens[r["doc_id"]])
    total, floor = sum(uses.values()), math.log10(sum(uses.values()) + 0.5 * (len(uses) + 1))
    scored = score_documents(docs).collect()
    assert Counter(r["doc_id"] for r in scored) == Counter(r["doc_id"] for r in rows)
    for r in scored:
        mine = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[r["doc_id"]], len(mine), sum(w in uses for w in mine), total)
        assert r["base_score"] == pytest.approx(sum(math.log10(uses[w] + 0.5) - floor for w in mine), rel=1e-9)


def test_toxicity_is_learned_from_documents(spark, docs, none):
    toxic = lambda i: i % 4 == 0
    texts = [(i, f"{prose(i, 70)} {'you utter numbskull' if toxic(i) else 'you kind friend'} {prose(i + 5000, 70)}") for i in range(600)]
    labels = spark.createDataFrame([(i, int(toxic(i))) for i, _ in texts] + [(1, None)], "doc_id long, toxic int")
    held = [r for r in score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), labels).collect() if r["held_out"]]
    assert np.mean([r["predicted"] == toxic(r["doc_id"]) for r in held]) > 0.95
    assert all(0 <= r["score"] < 0.5 for r in score_toxicity(docs, labels.limit(0)).collect())
    assert score_toxicity(none, labels).count() == 0


def test_shards_are_even_and_slots_gapless(spark, docs, none):
    texts = [(i, "hot copy of a page" if i % 3 == 0 else prose(i, 5 + i % 90)) for i in range(3000)]
    rows = shard_documents(spark.createDataFrame(texts, "doc_id long, text string"), 7).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 3000 and len(sizes) == 7 and sizes.max() / sizes.mean() < 1.01
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert shard_documents(docs, 4).count() == len(TEXTS) + 1 and shard_documents(none, 4).count() == 0


def test_many_shards_are_even_too(spark):
    texts = spark.range(30_000).selectExpr("id as doc_id", "concat('page ', id, repeat(' x', cast(id % 40 as int))) as text")
    sizes = shard_documents(texts, 3000).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 3000 and sizes.max() / sizes.mean() < 1.1


def test_shards_keep_the_order_of_the_stream(spark, tmp_path):
    # Two passes over the same documents: a document's copies lie a pass apart in its shard.
    stream = [(i * 37 % 2000, prose(i * 37 % 2000, 20)) for i in range(2000)] * 2
    path = str(tmp_path / "stream")
    spark.createDataFrame([(n, *row) for n, row in enumerate(stream)], "n long, doc_id long, text string").orderBy("n").drop("n").write.parquet(path)
    rows = corpus_pipeline.deal_shards(spark, spark.read.parquet(path), "").toPandas().sort_values(["shard", "slot"])
    assert len(rows) == 4000
    for _, shard in rows.groupby("shard"):
        ids, half = shard.doc_id.tolist(), len(shard) // 2
        place = {i: n for n, (i, _) in enumerate(stream[:2000])}
        assert ids[:half] == ids[half:] == sorted(set(ids), key=place.get) and shard.slot.tolist() == list(range(2 * half))


def test_best_fit_takes_the_tightest_room():
    assert pack([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert pack([11], 10) is None and pack([6, 6], 10, most=1) is None and pack([], 10) == []


def test_mixing_reads_all_and_repeats_small_sources(spark, docs, none):
    texts = [(i, prose(i, 50), "large" if i % 10 else "small") for i in range(4000)]
    rows = mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string"), most_repeats=3.0).toPandas()
    assert rows.doc_id.nunique() == 4000
    reads = rows.groupby("source").size() / rows.groupby("source").doc_id.nunique()
    assert reads["large"] == 1 and abs(reads["small"] - 3) < 0.05
    assert {r["doc_id"] for r in mix_sources(docs).collect()} == set(range(len(TEXTS)))
    assert mix_sources(none).count() == 0


def test_leaks_are_found_and_clean_texts_left_alone(spark, docs, none):
    items = [(i, f"{prose(900 + i, 20 + i)}. {prose(950 + i, 6)}.") for i in range(40)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    texts = [(i, f"{prose(i, 90)} {items[i % 40][1].upper() if i % 5 == 0 else ''} {prose(i + 700, 50)}") for i in range(200)]
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()}
    assert got == {(i, i % 40) for i in range(0, 200, 5)}
    assert find_leaks(docs, benchmark).count() == 0 == find_leaks(none, benchmark).count() == find_leaks(docs, benchmark.limit(0)).count()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Chat turns made up for the test: the log has the dependent call first.
    call = lambda i, args: f'[{{"id":"{i}","name":"find","arguments":{args}}}]'
    rows = [
        (1, 0, "user", "hi", None, None), (1, 1, "assistant", None, call("b", '"{\\"q\\":{\\"$result\\":\\"a\\"}}"'), None), (1, 2, "assistant", None, call("a", '"{\\"q\\":\\"x\\"}"'), None),
        (1, 3, "tool", "found x", None, "a"), (1, 4, "tool", "done", None, "b"), (1, 5, "tool", "lost", None, "z"),
        (2, 0, "assistant", "", call("a", '"{\\"q\\":5}"'), None), (None, None, None, None, None, None),
    ]
    chats = format_tool_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"), {"find": {"type": "object", "properties": {"q": {"type": "string"}}}})
    one = chats.where("conv_id = 1 and call_id is not null").orderBy("turn", "depth", "nth", "part").collect()
    assert [(r["call_id"], r["role"], r["problem"]) for r in one] == [("a", "assistant", None), ("a", "tool", None), ("b", "assistant", None), ("b", "tool", None), ("z", "tool", "orphan")]
    assert one[0]["line"] == '{"role":"assistant","tool_call":{"arguments":{"q":"x"},"id":"a","name":"find"}}'
    assert [r["problem"] for r in chats.where("conv_id = 2 and call_id = 'a'").collect()] == ["arguments.q: not of type string"]


def test_tool_calls_cut_off_in_the_log_are_reported(spark):
    # Made up for the test: the second list of calls ends in the middle.
    cut = '[{"id":"b","name":"fi'
    rows = [(1, 0, "assistant", "", '[{"id":"a","name":"find","arguments":"{}"}]', None), (1, 1, "assistant", "", cut, None), (1, 2, "assistant", "", "", None)]
    chats = format_tool_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"), {"find": {}})
    calls = chats.where("part = 1").orderBy("turn").collect()
    assert [r["problem"] for r in calls] == ["unanswered", "tool_calls: not JSON"]
    assert json.loads(calls[1]["line"])["tool_call"]["arguments"] == cut
