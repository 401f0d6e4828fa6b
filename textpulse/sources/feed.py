"""Parsing landed feed lines (one JSON text per line) into statuses, with reject reasons.

A line is *corrupt* when it is not exactly one complete JSON object (empty, truncated, followed
by more text, single-quoted, with a repeated key, or another JSON type) and *invalid* when it is
an object without a JSON integer ``id`` or without a string in ``text`` or
``extended_tweet.full_text`` (``{"limit": ...}`` notices, for one). ``from_json`` reads the fields
with an explicit schema but forgives much and turns any value into text, so the strict variant
parser decides on form and types. All of it is native and works on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.functions.casts import feed_time
from textpulse.functions.once import with_columns_once
from textpulse.sources.schemas import FEED_STATUS_JSON

CORRUPT = "corrupt"
INVALID = "invalid"


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (parsed struct) and ``reason`` (NULL for accepted lines)."""
    one_value = F.json_array_length(F.concat(F.lit("["), F.col("line"), F.lit("]"))) == 1
    strict = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("line"), F.lit("}")))
    parsed = F.from_json(F.col("line"), FEED_STATUS_JSON, {"mode": "PERMISSIVE"})
    # Parse each line once: the reason filters below would otherwise re-parse it per test.
    df = with_columns_once(lines, {"one_value": one_value, "strict": strict, "parsed": parsed})
    kind = lambda path: F.coalesce(F.schema_of_variant(F.try_variant_get("strict", path, "variant")), F.lit(""))
    text_of = lambda column, path: F.when(kind(path) == "STRING", F.col(column))
    status = F.col("parsed").withField("text", text_of("parsed.text", "$.v.text")).withField(
        "extended_tweet.full_text", text_of("parsed.extended_tweet.full_text", "$.v.extended_tweet.full_text"))
    df = df.withColumn("is_object", F.coalesce(F.col("one_value") & kind("$.v").startswith("OBJECT"), F.lit(False)))
    df = df.withColumn("status", F.when(F.col("is_object"), status)).drop("parsed", "one_value", "strict")
    has_text = F.coalesce(F.col("status.text"), F.col("status.extended_tweet.full_text")).isNotNull()
    reason = (
        F.when(~F.col("is_object"), F.lit(CORRUPT))
        .when(F.col("status.id").isNull() | ~has_text, F.lit(INVALID))
    )
    return df.withColumn("reason", reason).drop("is_object")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """(line_id, file_name, reason, line) of lines that did not become statuses."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason", "line")


def accepted_statuses(parsed: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Valid lines as statuses with a UTC ``created_at`` and the line id as arrival key (or the columns of ``keep``)."""
    s = "status"
    return parsed.where(F.col("reason").isNull()).select(
        F.col(f"{s}.id").alias("id"),
        F.col(f"{s}.text").alias("text"),
        F.col(f"{s}.extended_tweet").alias("extended_tweet"),
        F.col(f"{s}.author").alias("author"),
        feed_time(F.col(f"{s}.created_at")).alias("created_at"),
        F.col(f"{s}.source").alias("source"),
        F.col(f"{s}.lang").alias("lang"),
        *keep,
    )
