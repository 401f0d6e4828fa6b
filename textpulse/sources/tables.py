"""Batch and streaming readers for the Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table, a single file or a folder of part
files. Batch reads pass the explicit schema so Spark prunes columns and pushes filters into
the scan; streaming reads watch the table's path with a glob, so new files landing there are
picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textpulse.sources.schemas import TABLE_SCHEMAS

# Files a stream takes per micro-batch: a catch-up over a large backlog becomes a series of
# bounded batches (each with its own state commit) instead of one batch over everything.
FILES_PER_TRIGGER = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Read one table as a stream: every file of the table that lands in ``data_dir``.

    The source path is the glob ``<name>.parquet*``, which matches the table whether it is
    one file or a folder of part files, and new files or folders landing under that name.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet*")


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Read a folder of landed Parquet files of table ``name`` as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
