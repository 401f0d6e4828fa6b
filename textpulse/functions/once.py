"""Evaluate an expensive expression once per row, however many filters and columns read it.

Catalyst pushes a filter below the projection that defines the columns it tests and writes
the defining expression into the filter in place of the column. For cheap columns that is
ideal; for decoding a whole text or parsing a JSON line it means one evaluation per
reference, in the filter and again in the projection. A generator's output is a new
attribute that filters cannot be pushed through, so routing the value through one makes the
optimizer keep it as a value. Both helpers stay inside Spark's native generators and work on
batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def kept_value(value: Column, keep: Callable[[Column], Column]) -> Column:
    """``[value]`` when ``keep(value)`` holds, else ``[]``; explode it to filter rows on a derived value.

    Inside the array filter the value is computed once and the rules read a lambda variable.
    """
    return F.filter(F.array(value), keep)


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated exactly once per row (one-row ``inline``)."""
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))
