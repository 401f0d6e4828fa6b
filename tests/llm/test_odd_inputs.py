"""Odd rows, clashing column names and long runs: results that small regular inputs don't show."""

from __future__ import annotations

import json
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from textpulse.llm.linking import comparison_cells
from textpulse.llm.mixing import mix_sources
from textpulse.llm.near_vectors import BLOCK, MISS, hash_shape, links_within, near_vectors
from textpulse.llm.tool_chats import check_call, format_tool_chats, schema_error
from textpulse.llm.toxicity import AT_ONCE, STRIDE, WINDOW

MESSAGES = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
ORDER = ["turn", "depth", "nth", "call_id", "part"]


def calls(*listed) -> str:
    """A message's calls, made up for the tests."""
    return json.dumps([{"id": i, "name": "find", "arguments": a if isinstance(a, str) else json.dumps(a)} for i, a in listed])


def test_calls_that_use_the_same_result_keep_their_own_results(spark):
    use = {"of": {"$result": "a"}}
    rows = [(1, 0, "assistant", "", calls(("b", use)), None), (1, 1, "assistant", "", calls(("c", use)), None), (1, 2, "assistant", "", calls(("a", {})), None),
            *[(1, 3 + i, "tool", f"result {c}", None, c) for i, c in enumerate("cab")]]
    chats = format_tool_chats(spark.createDataFrame(rows, MESSAGES), {"find": {}}).where("call_id is not null").orderBy(*ORDER).collect()
    assert [(r["call_id"], r["role"], r["problem"]) for r in chats] == [(c, role, None) for c in "abc" for role in ("assistant", "tool")]


@pytest.mark.parametrize("arguments, problem", [
    ('{"q": NaN}', "arguments: not JSON"),
    ('{"q": "\\ud800"}', "arguments: not JSON"),
    ("[" * 100_000 + "]" * 100_000, "arguments: nested too deeply"),
    ("{", "arguments: not JSON"),
    ('{"q": "é\\u0000"}', None),
    (None, None),
])
def test_arguments_that_are_no_json_are_reported(spark, arguments, problem):
    text, _, found = check_call("find", arguments, {"find": {}})
    assert found == problem and (text is None) == (problem is not None)
    rows = [(1, 0, "assistant", None, calls(("a", arguments or "")), None)]
    chats = format_tool_chats(spark.createDataFrame(rows, MESSAGES).withColumn("depth", F.lit("x")), {"find": {}}).where("part = 1").collect()
    assert [r["problem"] for r in chats] == [problem or "unanswered"] and json.loads(chats[0]["line"])["tool_call"]["id"] == "a"


def test_no_messages_and_very_long_ones(spark):
    rows = spark.createDataFrame([(None, None, None, "long " * 100_000, None, None), (None, None, "tool", None, None, None)], MESSAGES)
    assert format_tool_chats(rows.limit(0), {}).count() == 0
    assert [len(r["line"]) > 400_000 for r in format_tool_chats(rows, {}).orderBy("part").collect()] == [True, False]


def test_schemas_may_allow_several_types():
    schema = {"type": ["integer", "null"], "minimum": 2}
    assert schema_error(None, schema) is schema_error(3, schema) is None
    assert schema_error(1, schema) == "arguments: out of range" and schema_error("x", schema) == schema_error(True, schema) == "arguments: not of type integer or null"


def test_sources_alternate_finely(spark):
    def longest_run(documents: int) -> int:
        rows = spark.range(documents).select(F.col("id").alias("doc_id"), F.lit("four words of text").alias("text"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"), F.lit(1).alias("turn"), F.lit("x").alias("mix_pass"))
        order = mix_sources(rows).orderBy("mix_position").select("source").toPandas()["source"]
        return max(len(list(run)) for _, run in groupby(order))

    assert longest_run(5_000) < 40 and longest_run(60_000) < 40


def test_long_texts_are_cut_on_the_grid_of_windows():
    step = AT_ONCE - WINDOW + STRIDE
    assert step % STRIDE == 0
    words = 3 * AT_ONCE + 17
    whole = {a for a in range(0, words - WINDOW + 1, STRIDE)}
    parts = {a + b for a in range(0, words - WINDOW + STRIDE, step) for b in range(0, min(AT_ONCE, words - a) - WINDOW + 1, STRIDE)}
    assert parts == whole


def test_near_copies_go_whatever_the_other_columns_are_called(spark):
    rng = np.random.default_rng(1)
    text = lambda: " ".join(f"w{i}" for i in rng.integers(0, 10_000, 60))
    same, other = text(), text()
    rows = [(1, same, "a", 1), (2, same, "b", 2), (3, other, "c", 3), (3, text(), "d", 4), (None, text(), "e", 5), (5, None, "f", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string, copy_id int").withColumn("row", F.lit(0))
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["first"] for r in kept.collect()) == ["a", "c", "d", "e", "f"]


def test_a_hot_bucket_is_compared_whole_and_dealt_out_once(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((3, 8))[rng.integers(0, 3, 1500)] + rng.standard_normal((1500, 8)) * 0.3
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    upper, weight = np.arange(1500) % 2 == 1, rng.integers(1, 4, 1500)
    for sides in (np.zeros(1500, bool), upper):
        near = (unit @ unit.T >= 0.93) & ~np.eye(1500, dtype=bool) & ((sides[:, None] != sides) | ~sides.any())
        links, group = links_within(x, weight, np.zeros((1500, 0), np.uint32), sides, 0.93)
        assert near.sum() > 1500 and links.tolist() == (near @ weight).tolist()
        first, before = np.arange(1500), None
        while before is None or (first != before).any():
            before = first
            first = np.array([min(first[n].min(initial=i), first[i]) for i, n in enumerate(near)])
        assert group.tolist() == first.tolist()
    hot = lambda n: comparison_cells(spark.range(n).select("id", F.lit(1).alias("key")), "id", BLOCK).count()
    assert hot(3_000) == 3_000 and hot(15_000) == 15_000


def test_hashes_grow_with_the_labels():
    small, large = hash_shape(1000, 0.93), hash_shape(10**9, 0.93)
    assert small[0] == 14 and 10**9 / 2 ** large[0] <= 64
    for bits, tables in (small, large):
        assert (1 - (1 - np.arccos(0.93) / np.pi) ** bits) ** tables <= MISS
    assert hash_shape(0, 1.0)[1] >= 1


def test_vectors_with_other_columns_and_none_at_all(spark):
    # The columns have the names of the steps' own ones.
    rows = [(1, [1.0, 0.0], 1, "a", 5), (2, [1.0, 0.1], 1, "b", 5), (2, [1.0, 0.1], 1, "b", 5), (3, [0.0, 1.0], 1, None, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, hashes string, weight int")
    got = sorted(tuple(r) for r in near_vectors(vectors).collect())
    assert got == [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 0, 3, True)]
    assert near_vectors(vectors.limit(0)).count() == 0
