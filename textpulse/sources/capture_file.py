"""The capture file: typing its text fields, and writing and reading it as CSV.

CSV options are chosen so any text survives a round trip: quotes are doubled (RFC 4180
``escape='"'``), records may span lines, writers keep outer spaces, timestamps carry
microseconds and an offset, and NULL is told apart from ''. Spark writes '' as ``""`` and
NULL as an unquoted empty field; the reader maps only the latter to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textpulse.functions.casts import capture_time, id_to_long
from textpulse.sources.schemas import CAPTURE_LOG_TYPED

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# An unquoted empty field reads back as this marker, which then becomes NULL; a quoted
# empty field stays ''. The marker is a NUL character, which post text does not contain.
_NULL_MARKER = "\u0000"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": _NULL_MARKER,
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def typed_capture_log(raw: DataFrame) -> DataFrame:
    """Type a capture file read as text: ``date`` as a UTC instant, ``tweet_id`` as BIGINT.

    Texts are kept exactly ('' stays '', nothing is trimmed); malformed times and ids give NULL.
    """
    return raw.select(
        "tweet",
        "matched_keywords",
        capture_time("date").alias("date"),
        "user_name",
        "source",
        id_to_long("tweet_id").alias("tweet_id"),
        "tweet_url",
    )


def write_capture_csv(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write records as CSV files with a header row into ``folder``.

    The default refuses to touch an existing folder; pass ``mode='overwrite'`` only for a
    folder the caller owns and means to replace.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(folder)


def read_capture_csv(spark: SparkSession, folder: str, schema: StructType = CAPTURE_LOG_TYPED) -> DataFrame:
    """Read a CSV capture folder back with an explicit schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(folder)


def stream_csv_writer(stream: DataFrame):
    """A ``DataStreamWriter`` appending CSV files with the same options as the batch sink."""
    return stream.writeStream.format("csv").options(**CSV_WRITE_OPTIONS).outputMode("append")
