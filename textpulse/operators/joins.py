"""Joins of large fact tables to small lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def join_code_table(facts: DataFrame, codes: DataFrame, on: Column, how: str = "inner") -> DataFrame:
    """Join ``facts`` to ``codes``; Spark broadcasts ``codes`` if its measured size is below the session's threshold."""
    return facts.join(codes, on, how)
