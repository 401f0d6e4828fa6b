"""Chats with tool calls as training lines: calls linked to results, ordered, checked, canonical.

A call meets its result by conversation and call id. Calls that use another call's result
(``{"$result": "<call id>"}`` in their arguments) come after it, even if the log has them the other
way round. Arguments are validated against the tool's JSON schema. Every message becomes one
canonical JSON line with its place in the conversation, so no conversation is gathered in a task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from textpulse.llm.common import saved

CALLS = "array<struct<id:string,name:string,arguments:string>>"
TYPES = {"string": str, "boolean": bool, "integer": int, "number": (int, float), "object": dict, "array": list, "null": type(None)}


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _no_number(text: str):
    raise ValueError(f"{text} is not JSON")


def _has_type(value, kind: str) -> bool:
    """A kind that JSON schemas don't know fits nothing; true and false aren't numbers."""
    return isinstance(value, TYPES.get(kind, ())) and not (isinstance(value, bool) and kind in ("integer", "number"))


def _refers(value) -> bool:
    return isinstance(value, dict) and set(value) == {"$result"}


def schema_error(value, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks the schema, or None.

    Knows type, enum, required, properties, additionalProperties, items, minimum and maximum. A
    reference to another call's result fits everywhere.
    """
    if _refers(value):
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_has_type(value, kind) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if _has_type(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            error = schema_error(value[name], known[name], f"{at}.{name}") if name in known else None if schema.get("additionalProperties", True) else f"{at}.{name}: not known"
            if error:
                return error
    if isinstance(value, list) and "items" in schema:
        return next((e for i, x in enumerate(value) if (e := schema_error(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def references(value) -> list[str]:
    """Ids of the calls whose results the arguments use."""
    if _refers(value):
        return [str(value["$result"])]
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return sorted({r for x in inner for r in references(x)})


def check_call(name: str | None, arguments: str | None, tools: dict[str, dict]) -> tuple[str | None, list[str], str | None]:
    """Canonical arguments of a call, the calls it refers to, and what is wrong with it.

    Arguments with NaN, half a character or thousands of nested values can't be written as JSON that others read.
    """
    try:
        value = json.loads(arguments or "{}", parse_constant=_no_number)
        text = canonical(value)
        text.encode()
        error = schema_error(value, tools[name]) if name in tools else "unknown tool"
        return text, references(value), error
    except ValueError:
        return None, [], "arguments: not JSON"
    except RecursionError:
        return None, [], "arguments: nested too deeply"


def _ordered(calls: DataFrame) -> DataFrame:
    """Place of every call: the turn it moves to and its depth there; ``cyclic`` if it waits for itself.

    Each round places the calls whose references are all placed, so rounds follow the longest
    chain of references, not the number of calls.
    """
    key = ["conv_id", "call_id"]
    wanted = calls.select(*key, F.explode("uses").alias("used")).distinct()
    there = calls.select("conv_id", F.col("call_id").alias("used")).distinct()
    edges = saved(wanted.join(there, ["conv_id", "used"]).select(*key, "used"), "tool-chats")
    start = calls.groupBy(*key).agg(F.min("turn").alias("turn"))
    placed = saved(start.join(edges, key, "left_anti").select(*key, "turn", F.lit(0).alias("depth")), "tool-chats")
    done = placed
    while not edges.isEmpty():
        known = done.select("conv_id", F.col("call_id").alias("used"), F.struct("turn", (F.col("depth") + 1).alias("depth")).alias("place"))
        ready = edges.join(known, ["conv_id", "used"], "left").groupBy(*key).agg(F.max("place").alias("place"), F.count("*").alias("all"), F.count("place").alias("met")).where("all = met")
        own = F.struct("turn", F.lit(0).alias("depth"))
        new = saved(start.join(ready, key).select(*key, F.greatest(own, "place").alias("p")).select(*key, "p.turn", "p.depth"), "tool-chats")
        if new.isEmpty():
            break
        done, edges = done.unionAll(new), saved(edges.join(new, key, "left_anti"), "tool-chats")
    waiting = start.join(edges.select(*key).distinct(), key).select(*key, "turn", F.lit(0).alias("depth"), F.lit(True).alias("cyclic"))
    return done.withColumn("cyclic", F.lit(False)).unionAll(waiting)


def format_tool_chats(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Canonical JSON lines of all messages, calls followed by their results.

    ``messages``: ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (JSON list of id, name and
    arguments) and, for results, ``tool_call_id``. ``tools`` maps names to JSON schemas.

    Returns ``conv_id``, ``turn``, ``depth``, ``nth``, ``part``, ``role``, ``call_id``, ``problem`` and ``line``.
    The order within a conversation is by ``turn``, ``depth``, ``nth``, ``call_id`` and ``part``. Problems: an invalid call, calls that are not JSON (one row with their text), a ``repeated id``, a call without
    a result (``unanswered``), a result without a call (``orphan``) and ``cyclic`` references; no message
    is dropped. NULL texts are written as empty, NULL ids match nothing, repeated rows are kept,
    other columns are ignored.
    """
    said = messages.select("conv_id", F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text"), "tool_calls", "tool_call_id")

    @pandas_udf("arguments string, uses array<string>, problem string")
    def checked(names: pd.Series, arguments: pd.Series, broken: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(canonical(a), [], "tool_calls: not JSON") if b else check_call(n, a, tools) for n, a, b in zip(names, arguments, broken)], columns=["arguments", "uses", "problem"])

    listed = said.where("tool_calls is not null").select("conv_id", "turn", "tool_calls", F.from_json("tool_calls", CALLS).alias("calls"))
    listed = listed.withColumn("broken", F.col("calls").isNull() & ~F.trim("tool_calls").isin("", "null"))
    unread = F.array(F.struct(F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("name"), F.col("tool_calls").alias("arguments")))
    calls = listed.select("conv_id", "turn", "broken", F.posexplode(F.when(F.col("broken"), unread).otherwise(F.col("calls"))).alias("nth", "call"))
    calls = saved(calls.select("conv_id", "turn", "nth", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), checked("call.name", "call.arguments", "broken").alias("c")).select("conv_id", "turn", "nth", "call_id", "name", "c.*"), "tool-chats")
    key = ["conv_id", "call_id"]
    places = _ordered(calls.where("conv_id is not null and call_id is not null"))
    first = calls.groupBy(*key).agg(F.min("nth").alias("nth"), F.count("*").alias("times"))
    places = saved(places.join(first, key), "tool-chats")
    results = said.where("role = 'tool'").select("conv_id", F.col("tool_call_id").alias("call_id"), "turn", "text")
    answered = results.select(*key).distinct().withColumn("answered", F.lit(True))

    place = places.select(*key, F.col("turn").alias("to_turn"), "depth", F.col("nth").alias("to_nth"), "cyclic", "times")
    problem = F.coalesce("problem", F.when(F.col("times") > 1, "repeated id"), F.when(F.col("cyclic"), "cyclic"), F.when(F.col("answered").isNull(), "unanswered"))
    columns = ["conv_id", "turn", "depth", "nth", "part", "role", "call_id", "problem", "name", "body"]
    asked = calls.join(place, key, "left").join(answered, key, "left").select(
        "conv_id", F.coalesce("to_turn", "turn").alias("turn"), F.coalesce("depth", F.lit(0)).alias("depth"), "nth", F.lit(1).alias("part"), F.lit("assistant").alias("role"), "call_id", problem.alias("problem"), "name", F.col("arguments").alias("body"))
    replies = results.join(place, key, "left").select(
        "conv_id", F.coalesce("to_turn", "turn").alias("turn"), F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("to_nth", F.lit(0)).alias("nth"), F.lit(2).alias("part"), F.lit("tool").alias("role"), "call_id",
        F.when(F.col("to_turn").isNull(), "orphan").alias("problem"), F.lit(None).cast("string").alias("name"), F.col("text").alias("body"))
    plain = said.where("role is null or role <> 'tool'").select("conv_id", "turn", F.lit(0).alias("depth"), F.lit(0).alias("nth"), F.lit(0).alias("part"), "role", F.lit(None).cast("string").alias("call_id"), F.lit(None).cast("string").alias("problem"), F.lit(None).cast("string").alias("name"), F.col("text").alias("body"))

    @pandas_udf("string")
    def line(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for parts, roles, ids, names, bodies in batches:
            # a call's arguments are canonical JSON already
            yield pd.Series([
                f'{{"role":{canonical(role)},"tool_call":{{"arguments":{body or "null"},"id":{canonical(i)},"name":{canonical(name)}}}}}' if part == 1
                else canonical({"role": role, "content": body} | ({"tool_call_id": i} if part == 2 else {}))
                for part, role, i, name, body in zip(parts, roles, ids, names, bodies)
            ], dtype="object")

    return asked.select(columns).unionAll(replies.select(columns)).unionAll(plain.select(columns)).withColumn("line", line("part", "role", "call_id", "name", "body")).drop("name", "body")
