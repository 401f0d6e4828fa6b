"""Structured Streaming jobs of the capture workflow.

Every job reads a file stream with an explicit schema, keeps its progress and state in a
checkpoint folder, and writes to a file sink whose commit log makes output exactly-once: a
restart on the same checkpoint resumes after the last committed batch, so nothing is lost
or written twice. ``trigger`` defaults to ``availableNow`` (process what has landed, then
stop), which suits scheduled catch-up runs; pass e.g. ``{"processingTime": "30 seconds"}``
to keep a job running.

De-duplication of redelivered statuses keeps every seen id in the state store with no
watermark, because a redelivery may come arbitrarily late. That state grows with the number
of distinct ids, so stateful jobs use the RocksDB state store (state on executor disk, not in
the JVM heap) unless the session already names a provider. A checkpoint keeps the provider
it was started with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textpulse.functions import text as tx
from textpulse.models.features import probability_of_positive
from textpulse.operators.capture import accepted_records, annotate, capture_records, first_captured
from textpulse.sources.capture_file import read_capture_csv, stream_csv_writer, write_capture_csv
from textpulse.sources.feed import CORRUPT, INVALID, accepted_statuses, parse_feed_lines, rejected_lines
from textpulse.sources.schemas import CAPTURE_RECORD, QUARANTINE_RECORD

AVAILABLE_NOW = {"availableNow": True}

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
IN_MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


class StreamFailed(RuntimeError):
    pass


def await_query(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait until the query ends, however long it takes, and raise if it failed.

    With ``timeout_s``, a query that takes longer is stopped and counts as failed.
    """
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise StreamFailed(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    err = query.exception()
    if err is not None:
        raise StreamFailed(str(err))


def prefer_disk_state(stream: DataFrame) -> None:
    """Use the RocksDB state store for this session's stateful queries when the session still
    has the built-in in-memory provider; any other provider is left alone. Stateful ``start_*``
    functions call this unless given ``disk_state=False``."""
    conf = stream.sparkSession.conf
    if conf.get(STATE_PROVIDER_CONF, IN_MEMORY_PROVIDER) == IN_MEMORY_PROVIDER:
        conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def start_status_capture(
    statuses: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    keywords: Sequence[str] = tx.DEFAULT_KEYWORDS,
    link_prefix: str = tx.LINK_PREFIX,
    trigger: dict = AVAILABLE_NOW,
    disk_state: bool = True,
) -> StreamingQuery:
    """Append seven-field capture records (CSV with header) for accepted statuses."""
    if disk_state:
        prefer_disk_state(statuses)
    records = capture_records(statuses, keywords, link_prefix)
    return (
        stream_csv_writer(records)
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


# How long after a status's first capture a redelivery is still recognised as a copy.
REDELIVERY_BOUND = "3 days"


def start_bounded_capture(
    statuses: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    bound: str = REDELIVERY_BOUND,
    keywords: Sequence[str] = tx.DEFAULT_KEYWORDS,
    link_prefix: str = tx.LINK_PREFIX,
    trigger: dict = AVAILABLE_NOW,
    disk_state: bool = True,
) -> StreamingQuery:
    """Capture with de-duplication state that is kept for a bounded time.

    A copy taken up within ``bound`` of its status's first capture is dropped; then the id is
    forgotten, so the state stops growing with the stream. A later copy is captured again
    rather than lost; the Parquet output keeps ``received_at`` so such repeats can be found
    (``number_copies``). The watermark is on the time at which a micro-batch runs, which never
    goes back, so posts that land late or out of order are never dropped as late.
    """
    if disk_state:
        prefer_disk_state(statuses)
    records = accepted_records(statuses, keywords, link_prefix, keep=("received_at",))
    taken = records.withColumn("taken_at", F.current_timestamp()).withWatermark("taken_at", bound)
    deduped = taken.dropDuplicatesWithinWatermark(["tweet_id"]).drop("taken_at")
    return (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def number_copies(captured: DataFrame) -> DataFrame:
    """Add ``copy``: 1 for a status's first capture, 2, 3, ... for copies captured again later.

    Groups are the captures of one id (a handful of rows at most), so the window is cheap.
    """
    w = Window.partitionBy("tweet_id").orderBy("received_at", "tweet_url")
    return captured.withColumn("copy", F.row_number().over(w))


def start_feed_capture(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    keywords: Sequence[str] = tx.DEFAULT_KEYWORDS,
    link_prefix: str = tx.LINK_PREFIX,
    trigger: dict = AVAILABLE_NOW,
    disk_state: bool = True,
) -> StreamingQuery:
    """Parse feed lines and append capture records of the valid, accepted statuses."""
    statuses = accepted_statuses(parse_feed_lines(lines))
    return start_status_capture(statuses, output_dir, checkpoint_dir, keywords, link_prefix, trigger, disk_state)


def start_quarantine(lines: DataFrame, quarantine_dir: str, checkpoint_dir: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append rejected feed lines with their reason to a Parquet quarantine table."""
    rejects = rejected_lines(parse_feed_lines(lines))
    return (
        rejects.writeStream.format("parquet")
        .outputMode("append")
        .option("path", quarantine_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


FILE_COUNTS = "file_name STRING, lines BIGINT, corrupt BIGINT, invalid BIGINT"
DELIVERIES = "file_name STRING, tweet_id BIGINT"


def start_recorded_capture(
    lines: DataFrame,
    run_dir: str,
    keywords: Sequence[str] = tx.DEFAULT_KEYWORDS,
    link_prefix: str = tx.LINK_PREFIX,
    trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Capture from landed feed files and keep account of every file.

    Each batch is parsed once and leaves four parts in ``run_dir``, each in a folder of the batch's own, so
    that a replayed batch replaces what it had written: ``capture`` (CSV, ids captured by no earlier batch),
    ``quarantine`` (rejected lines), ``files`` (lines by outcome) and ``deliveries`` (accepted ids by file).
    The ids seen so far are those files, not state of the stream. ``feed_ledger`` adds the account up.
    """
    spark = lines.sparkSession
    for name, schema in (("quarantine", QUARANTINE_RECORD), ("files", FILE_COUNTS), ("deliveries", DELIVERIES)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{run_dir}/{name}/batch_id=-1")
    write_capture_csv(spark.createDataFrame([], CAPTURE_RECORD), f"{run_dir}/capture/batch_id=-1", "ignore")

    def record(batch: DataFrame, batch_id: int) -> None:
        put = lambda rows, name: rows.write.mode("overwrite").parquet(f"{run_dir}/{name}/batch_id={batch_id}")
        # ids of one file's rows rise in the order of its lines
        parsed = parse_feed_lines(batch.withColumn("place", F.monotonically_increasing_id())).persist()
        try:
            outcomes = [F.count_if(F.col("reason") == r).alias(r) for r in (CORRUPT, INVALID)]
            put(parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), *outcomes), "files")
            put(rejected_lines(parsed), "quarantine")
            statuses = accepted_statuses(parsed, keep=("file_name", "place")).withColumn("delivery", F.struct("file_name", "place"))
            put(accepted_records(statuses, keywords, link_prefix, keep=("file_name",)).select("file_name", "tweet_id").distinct(), "deliveries")
            earlier = batch.sparkSession.read.parquet(f"{run_dir}/deliveries").where(F.col("batch_id") < batch_id).select("tweet_id")
            posts = first_captured(statuses, keywords, link_prefix, received="delivery").join(earlier, "tweet_id", "left_anti")
            write_capture_csv(posts.select(CAPTURE_RECORD.names), f"{run_dir}/capture/batch_id={batch_id}", "overwrite")
        finally:
            parsed.unpersist()

    return lines.writeStream.foreachBatch(record).option("checkpointLocation", f"{run_dir}/checkpoint").trigger(**trigger).start()


def read_recorded_capture(spark: SparkSession, run_dir: str) -> DataFrame:
    """The posts captured by ``start_recorded_capture``."""
    return read_capture_csv(spark, f"{run_dir}/capture", CAPTURE_RECORD).select(CAPTURE_RECORD.names)


def feed_ledger(spark: SparkSession, run_dir: str) -> DataFrame:
    """(file_name, lines, corrupt, invalid, captured) per file taken so far.

    An id counts as captured in the first file by name that has it accepted, whichever run took that file, so
    the ledger doesn't depend on how files were spread over runs.
    """
    files = spark.read.parquet(f"{run_dir}/files").groupBy("file_name").agg(*[F.sum(c).alias(c) for c in ("lines", CORRUPT, INVALID)])
    first = spark.read.parquet(f"{run_dir}/deliveries").groupBy("tweet_id").agg(F.min("file_name").alias("file_name"))
    captured = first.groupBy("file_name").agg(F.count(F.lit(1)).alias("captured"))
    return files.join(captured, "file_name", "left").na.fill(0, ["captured"])


def start_keyword_counts(
    statuses: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    keywords: Sequence[str] = tx.DEFAULT_KEYWORDS,
    trigger: dict = AVAILABLE_NOW,
    disk_state: bool = True,
) -> StreamingQuery:
    """Keep a running count of distinct captured ids per keyword.

    The aggregation state lives in the checkpoint. After each batch the full, small result
    (one row per keyword) is written as snapshot ``batch_id=<n>`` under ``table_dir``; a
    replayed batch writes its own snapshot anew, which also mends a half-written one. ``read_latest_snapshot``
    returns the newest one.
    """
    if disk_state:
        prefer_disk_state(statuses)
    accepted = annotate(statuses, keywords).where(F.col("accepted")).select("id", "keywords").dropDuplicates(["id"])
    counts = accepted.select(F.explode("keywords").alias("keyword")).groupBy("keyword").agg(F.count(F.lit(1)).alias("posts"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def read_latest_snapshot(spark, table_dir: str) -> DataFrame:
    """The newest snapshot written by ``start_keyword_counts`` (partition pruning reads only it)."""
    snapshots = spark.read.parquet(table_dir)
    latest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def start_scoring(
    statuses: DataFrame,
    model: PipelineModel,
    output_dir: str,
    checkpoint_dir: str,
    keywords: Sequence[str] = tx.DEFAULT_KEYWORDS,
    trigger: dict = AVAILABLE_NOW,
    disk_state: bool = True,
) -> StreamingQuery:
    """Capture statuses, score each captured text with ``model`` and append (tweet_id, probability, prediction)."""
    if disk_state:
        prefer_disk_state(statuses)
    records = capture_records(statuses, keywords).select("tweet_id", F.col("tweet").alias("text"))
    scored = model.transform(records).withColumn("probability_1", probability_of_positive("probability"))
    out = scored.select(
        "tweet_id",
        F.col("probability_1").alias("probability"),
        (F.col("probability_1") > 0.5).cast("double").alias("prediction"),
    )
    return (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
