"""Streaming jobs run to completion over the tables of a data folder.

Each job starts its stream with ``availableNow``, waits for it, and returns what the sink holds,
read back with the sink's explicit schema. Output, checkpoint and quarantine lie in ``run_dir``:
a later run with the same folder takes up only what has landed since. Without one, a job starts
afresh in a new folder under the shared workspace. ``keywords`` names the terms to track.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions import text as tx
from textpulse.functions.casts import utc_day
from textpulse.models import evaluation
from textpulse.operators import capture as cap
from textpulse.operators import cases, terms
from textpulse.operators.archive import merge_posts, read_archive
from textpulse.plans import sentiment_jobs
from textpulse.plans.capture_jobs import backfill_sql
from textpulse.sources.capture_file import read_capture_csv, typed_capture_log, write_capture_csv
from textpulse.sources.feed import accepted_statuses, parse_feed_lines
from textpulse.sources.landed import stream_feed_files
from textpulse.sources.schemas import CAPTURE_LOG_TYPED, CAPTURE_RECORD, CAPTURE_RECORD_ARRIVAL, QUARANTINE_RECORD
from textpulse.sources.tables import read_table, stream_table
from textpulse.streaming import jobs
from textpulse.workspace import new_run_dir

# Terms a running capture may take up later.
ADDED_KEYWORDS = ("COVID-19", "corona virus")


def stream_capture(spark: SparkSession, data_dir: str, run_dir: str | None = None, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """Capture the statuses stream into a CSV folder and return the captured records."""
    run = run_dir or new_run_dir(spark, "stream_capture")
    q = jobs.start_status_capture(stream_table(spark, data_dir, "statuses"), f"{run}/capture", f"{run}/checkpoint", keywords)
    jobs.await_query(q)
    return read_capture_csv(spark, f"{run}/capture", CAPTURE_RECORD)


def stream_capture_windowed(spark: SparkSession, data_dir: str, run_dir: str | None = None, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """Capture the statuses stream with watermark-bounded de-duplication; number the captures of each id."""
    run = run_dir or new_run_dir(spark, "stream_capture_windowed")
    q = jobs.start_bounded_capture(
        stream_table(spark, data_dir, "statuses"), f"{run}/capture", f"{run}/checkpoint", keywords=keywords)
    jobs.await_query(q)
    return jobs.number_copies(spark.read.schema(CAPTURE_RECORD_ARRIVAL).parquet(f"{run}/capture"))


def stream_subscribe(spark: SparkSession, data_dir: str, run_dir: str | None = None, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """English keyword statuses of the stream, appended unchanged to a Parquet folder."""
    run = run_dir or new_run_dir(spark, "stream_subscribe")
    kept = cap.subscribe(stream_table(spark, data_dir, "statuses"), keywords)
    q = (
        kept.writeStream.format("parquet")
        .option("path", f"{run}/statuses")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    jobs.await_query(q)
    return spark.read.schema(kept.schema).parquet(f"{run}/statuses")


def run_feed_capture(spark: SparkSession, lines: DataFrame, run: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> None:
    """Start and finish the two feed queries (capture records and quarantine) of one run folder."""
    capture = jobs.start_feed_capture(lines, f"{run}/capture", f"{run}/checkpoint/capture", keywords)
    quarantine = jobs.start_quarantine(lines, f"{run}/quarantine", f"{run}/checkpoint/quarantine")
    try:
        jobs.await_query(capture)
        jobs.await_query(quarantine)
    finally:  # if one fails, the other must not run on
        capture.stop()
        quarantine.stop()


def _feed_lines(spark: SparkSession, data_dir: str, feed_dir: str | None) -> DataFrame:
    return stream_feed_files(spark, feed_dir) if feed_dir else stream_table(spark, data_dir, "feed_lines")


def feed_capture(spark: SparkSession, data_dir: str, run_dir: str | None = None, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS, feed_dir: str | None = None) -> DataFrame:
    """Captured records of the feed's lines: of the text files in ``feed_dir``, or else of the table."""
    run = run_dir or new_run_dir(spark, "feed_capture")
    run_feed_capture(spark, _feed_lines(spark, data_dir, feed_dir), run, keywords)
    return read_capture_csv(spark, f"{run}/capture", CAPTURE_RECORD)


def stream_bad_records(spark: SparkSession, data_dir: str, run_dir: str | None = None, feed_dir: str | None = None) -> DataFrame:
    """Rejected feed lines with their reason, while valid ones are captured."""
    run = run_dir or new_run_dir(spark, "stream_bad_records")
    run_feed_capture(spark, _feed_lines(spark, data_dir, feed_dir), run)
    return spark.read.schema(QUARANTINE_RECORD).parquet(f"{run}/quarantine")


def scheduled_feed_capture(spark: SparkSession, data_dir: str, run_dir: str | None = None, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS, feed_dir: str | None = None) -> DataFrame:
    """One run of a recurring capture: take up the text files that landed since the last, return the account of all files.

    Files are those in ``feed_dir``, or else in ``data_dir``. Captured posts and rejected lines lie in ``run_dir``.
    """
    run = run_dir or new_run_dir(spark, "scheduled_feed_capture")
    jobs.await_query(jobs.start_recorded_capture(stream_feed_files(spark, feed_dir or data_dir), run, keywords))
    return jobs.feed_ledger(spark, run)


def keyword_backfill(spark: SparkSession, data_dir: str, run_dir: str | None = None, keywords: Sequence[str] = ADDED_KEYWORDS) -> DataFrame:
    """Stored posts that the capture in ``run_dir`` missed because it didn't track ``keywords`` yet; adds them to it.

    The capture's folder belongs to its stream, whose log would hide files of others, so the added posts lie
    beside it in ``backfill``; ``whole_capture`` reads both. Without ``run_dir``, the capture is made first.
    """
    run = run_dir or new_run_dir(spark, "keyword_backfill")
    if run_dir is None:
        stream_capture(spark, data_dir, run)
    missed = cap.missed_by(read_table(spark, data_dir, "statuses"), tx.DEFAULT_KEYWORDS, keywords)
    write_capture_csv(spark.createDataFrame([], CAPTURE_RECORD), f"{run}/backfill", "ignore")
    write_capture_csv(missed.join(whole_capture(spark, run).select("tweet_id"), "tweet_id", "left_anti").select(CAPTURE_RECORD.names), f"{run}/backfill", "append")
    return missed


def whole_capture(spark: SparkSession, run_dir: str) -> DataFrame:
    """All posts of a capture: those its stream took and those added later, each id once."""
    taken = read_capture_csv(spark, f"{run_dir}/capture", CAPTURE_RECORD)
    added = read_capture_csv(spark, f"{run_dir}/backfill", CAPTURE_RECORD)
    return taken.unionByName(added.join(taken.select("tweet_id"), "tweet_id", "left_anti"))


def capture_archive(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Merge the saved capture file, then the captures of the statuses and of the feed lines, into the archive in ``run_dir``."""
    archive = f"{run_dir or new_run_dir(spark, 'capture_archive')}/archive"
    saved = typed_capture_log(read_table(spark, data_dir, "capture_log")).withColumnRenamed("user_name", "user")
    feed = accepted_statuses(parse_feed_lines(read_table(spark, data_dir, "feed_lines")))
    for posts in (saved, cap.first_captured(read_table(spark, data_dir, "statuses")), cap.first_captured(feed, received="line_id")):
        merge_posts(posts, archive)
    return read_archive(spark, archive)


def stream_keyword_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    run = run_dir or new_run_dir(spark, "stream_keyword_counts")
    q = jobs.start_keyword_counts(stream_table(spark, data_dir, "statuses"), f"{run}/counts", f"{run}/checkpoint", keywords)
    jobs.await_query(q)
    return jobs.read_latest_snapshot(spark, f"{run}/counts").select("keyword", F.col("posts").cast("bigint"))


def stream_score(spark: SparkSession, data_dir: str, run_dir: str | None = None, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS, model_path: str | None = None) -> DataFrame:
    """Score captured posts of the statuses stream with the saved sentiment model."""
    model = sentiment_jobs.saved_model(spark, data_dir, model_path)
    run = run_dir or new_run_dir(spark, "stream_score")
    q = jobs.start_scoring(stream_table(spark, data_dir, "statuses"), model, f"{run}/scores", f"{run}/checkpoint", keywords)
    jobs.await_query(q)
    return spark.read.parquet(f"{run}/scores")


def sentiment_by_keyword(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS, model_path: str | None = None) -> DataFrame:
    """Daily captured posts and predicted positives per keyword, scored by the saved model."""
    model = sentiment_jobs.saved_model(spark, data_dir, model_path)
    captured = cap.captured_with_keywords(read_table(spark, data_dir, "statuses"), keywords)
    scored = sentiment_jobs.search.score(model, captured.withColumnRenamed("tweet", "text"))
    per_kw = scored.select(F.explode("keywords").alias("keyword"), utc_day("date").alias("day"), "prediction")
    return per_kw.groupBy("keyword", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("prediction") == 1.0).alias("positive")
    )


def sentiment_daily_share(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS, model_path: str | None = None) -> DataFrame:
    """Per UTC day, the share of captured posts (all keywords, each post once) predicted positive,
    with a 95% Wilson interval, scored by the saved model."""
    model = sentiment_jobs.saved_model(spark, data_dir, model_path)
    captured = cap.capture_records(read_table(spark, data_dir, "statuses"), keywords)
    scored = sentiment_jobs.search.score(model, captured.withColumnRenamed("tweet", "text"))
    return evaluation.daily_positive_share(scored.select(utc_day("date").alias("day"), "prediction"))


def outbreak_mood_lag(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS, model_path: str | None = None) -> DataFrame:
    """How daily cases go with the number and the mood of posts up to two weeks later, scored by the saved model."""
    model = sentiment_jobs.saved_model(spark, data_dir, model_path)
    captured = cap.first_captured(read_table(spark, data_dir, "statuses"), keywords)
    scored = sentiment_jobs.search.score(model, captured.withColumnRenamed("tweet", "text"))
    daily = scored.groupBy(utc_day("date").alias("day")).agg(F.count(F.lit(1)).alias("posts"), F.avg(F.col("prediction")).alias("mood"))
    return cases.lagged_correlation(cases.cases_by_day(read_table(spark, data_dir, "timeline_points")), daily)


def sentiment_word_clouds(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Word-cloud terms of the saved posts that the saved model reads as negative, and of the positive ones."""
    model = sentiment_jobs.saved_model(spark, data_dir, model_path)
    posts = typed_capture_log(read_table(spark, data_dir, "capture_log")).where("tweet is not null")
    return terms.sentiment_word_clouds(sentiment_jobs.search.score(model, posts.select("tweet", F.col("tweet").alias("text"))))


def capture_file_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every row of the saved capture file with the saved model; write and return the table."""
    model = sentiment_jobs.saved_model(spark, data_dir, model_path)
    typed = typed_capture_log(read_table(spark, data_dir, "capture_log"))
    present = typed.select("tweet_url", "tweet_id", "tweet", F.coalesce("tweet", F.lit("")).alias("text"))
    scored = sentiment_jobs.search.score(model, present)
    out = scored.select(
        "tweet_url",
        "tweet_id",
        F.when(F.col("tweet").isNotNull(), F.col("probability_1")).alias("probability"),
        F.when(F.col("tweet").isNotNull(), F.col("prediction")).alias("prediction"),
    )
    run = new_run_dir(spark, "capture_file_scoring")
    out.write.parquet(f"{run}/scores")
    return spark.read.parquet(f"{run}/scores")


def csv_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed capture file as CSV with a header, then read it back with its schema."""
    typed = typed_capture_log(read_table(spark, data_dir, "capture_log"))
    folder = f"{new_run_dir(spark, 'csv_sink_roundtrip')}/capture"
    # The folder is new to this run; overwrite is how the sink replaces earlier output.
    write_capture_csv(typed, folder, mode="overwrite")
    return read_capture_csv(spark, folder, CAPTURE_LOG_TYPED)


KEYWORD_BACKFILL_SQL = backfill_sql(ADDED_KEYWORDS)
