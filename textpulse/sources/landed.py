"""Readers for files as they are downloaded or landed, mapped to the table schemas.

- Summary responses of the case-count service: JSON objects with a ``Global`` object, a
  ``Countries`` array and the response time ``Date``, under the service's capitalised keys.
  A landing job stores one response per line (JSON Lines) or one per file (``multi_line``).
- Timeline responses: JSON objects whose ``data`` array holds the daily counts as text.
- Province reports: JSON arrays of status records.
- Feed files: text, one JSON status per line.
- Code tables: CSV files with a header row (``Country,Code`` or ``State,Code``).
- The labelled sentiment file: six columns without a header (target, id, date, query, user,
  text), read with an explicit schema instead of type inference.

Every reader passes an explicit schema, so no job scans the input to infer types, and each
file is read by the task that owns it; the result is an ordinary DataFrame in the table's
schema that every job accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textpulse.functions.casts import iso_utc_time
from textpulse.sources.capture_file import CSV_READ_OPTIONS
from textpulse.sources.schemas import COUNTRY_CODE, FEED_LINE, PROVINCE_REPORT, STATE_CODE, SUMMARY_PAYLOAD, TIMELINE_POINT, TRAINING_POST
from textpulse.sources.tables import FILES_PER_TRIGGER

# Keys of a summary response and of each country entry, as the service names them. The landing job
# may have added the number and time of the request.
SUMMARY_RESPONSE = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField(
            "Global",
            T.StructType(
                [
                    T.StructField("TotalConfirmed", T.LongType()),
                    T.StructField("NewConfirmed", T.LongType()),
                    T.StructField("TotalDeaths", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "Countries",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("Country", T.StringType()),
                        T.StructField("CountryCode", T.StringType()),
                        T.StructField("TotalConfirmed", T.LongType()),
                        T.StructField("NewConfirmed", T.LongType()),
                        T.StructField("Date", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def summary_columns(response: Column) -> list[Column]:
    """``fetched_at``, ``global`` and ``countries`` of a parsed response, in the table's names."""
    g = response["Global"]
    world = F.when(
        g.isNotNull(),
        F.struct(
            g["TotalConfirmed"].alias("total_confirmed"),
            g["NewConfirmed"].alias("new_confirmed"),
            g["TotalDeaths"].alias("total_deaths"),
        ),
    )
    countries = F.transform(
        response["Countries"],
        lambda c: F.struct(
            c["Country"].alias("country"),
            c["CountryCode"].alias("country_code"),
            c["TotalConfirmed"].alias("total_confirmed"),
            c["NewConfirmed"].alias("new_confirmed"),
            c["Date"].alias("date"),
        ),
    )
    return [iso_utc_time(F.coalesce(response["fetched_at"], response["Date"])).alias("fetched_at"), world.alias("global"), countries.alias("countries")]


def read_summary_responses(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Landed summary responses as ``summary_payloads`` rows.

    ``payload_id`` and ``fetched_at`` are those kept with the document. Without them, the id is a 64-bit
    hash of the file path and the response time, stable across re-reads of the same landing folder, and
    the response time is the time of the fetch.
    """
    raw = spark.read.schema(SUMMARY_RESPONSE).option("multiLine", multi_line).option("mode", "PERMISSIVE").json(path)
    with_file = raw.select(F.struct(*[F.col(f.name) for f in SUMMARY_RESPONSE.fields]).alias("r"), F.col("_metadata.file_path").alias("file"))
    rows = with_file.select(F.coalesce("r.payload_id", F.xxhash64("file", "r.Date")).alias("payload_id"), *summary_columns(F.col("r")))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_PAYLOAD.fields])


TIMELINE_RESPONSE = (
    "data ARRAY<STRUCT<countrycode: STRING, area: STRING, date: STRING, cases: STRING, deaths: STRING, recovered: STRING>>"
)
PROVINCE_RECORD = "report_id BIGINT, Country STRING, Province STRING, Confirmed BIGINT, Status STRING, Date STRING"


def _identified(rows: DataFrame, schema: T.StructType, given: str | None = None) -> DataFrame:
    """``rows`` (file path, then the table's columns after its id) with the id of column ``given`` or else a stable hash of file and content."""
    key, *rest = schema.fields
    content = [c for c in rows.columns if c != given]
    own = F.xxhash64(*content)
    return rows.select(F.coalesce(given, own) if given else own, *content[1:]).toDF(key.name, *[f.name for f in rest])


def read_timeline_responses(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Landed timeline responses as ``timeline_points`` rows; equal entries of a file share an id."""
    raw = spark.read.schema(TIMELINE_RESPONSE).option("multiLine", multi_line).json(path)
    return _identified(raw.select(F.col("_metadata.file_path"), F.inline("data")), TIMELINE_POINT)


def read_province_reports(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Landed arrays of province records as ``province_reports`` rows.

    A record keeps the ``report_id`` it carries; equal records of a file that carry none share an id.
    """
    raw = spark.read.schema(PROVINCE_RECORD).option("multiLine", multi_line).json(path)
    return _identified(raw.select(F.col("_metadata.file_path"), "*"), PROVINCE_REPORT, "report_id")


def _feed_lines(text: DataFrame) -> DataFrame:
    file = F.col("_metadata.file_path")
    columns = [F.xxhash64(file, "value"), F.col("_metadata.file_name"), F.col("value")]
    return text.select(*[c.alias(f.name) for c, f in zip(columns, FEED_LINE.fields)])


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed files as ``feed_lines`` rows. LF, CR and CRLF end a line; equal lines of a file share an id, so ids don't depend on how it is read."""
    return _feed_lines(spark.read.text(path))


def stream_feed_files(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """``read_feed_files`` as a stream: every file that lands in the folder is taken once."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    return _feed_lines(reader.text(path))


def read_code_csv(spark: SparkSession, path: str, kind: str = "country") -> DataFrame:
    """A code table CSV with a header row, every field as text: (country, code) or (state, code).

    The header's names are replaced by the table's, so ``Country``/``State`` and ``Code`` map by
    position; surrounding spaces are kept because joins match names exactly.
    """
    schema = {"country": COUNTRY_CODE, "state": STATE_CODE}[kind]
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .csv(path)
    )


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """The six-column labelled file (no header) in the ``training_posts`` schema.

    The explicit schema replaces type inference, which would read the whole file once more
    and could type the id column differently from file to file. Quoting follows the capture
    file: an unquoted empty field is NULL, a quoted one (``""``) is ''.
    """
    options = {**CSV_READ_OPTIONS, "header": "false"}
    return spark.read.schema(TRAINING_POST).options(**options).csv(path)
