"""Feed parsing and the streaming jobs, checked against brute-force Python and batch results."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import as_bag, data_dir
from textpulse.functions import text as tx
from textpulse.operators.capture import capture_records
from textpulse.models import search
from textpulse.plans import capture_jobs, sentiment_jobs, stream_jobs
from textpulse.sources.capture_file import read_capture_csv
from textpulse.sources.feed import accepted_statuses, parse_feed_lines
from textpulse.sources.schemas import CAPTURE_RECORD, FEED_LINE
from textpulse.sources.tables import read_table, stream_folder
from textpulse.streaming import jobs
from textpulse.workspace import new_run_dir

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


def py_reason(line: str):
    try:
        obj = json.loads(line)
    except ValueError:
        return "corrupt"
    if not isinstance(obj, dict):
        return "corrupt"
    i = obj.get("id")
    if not isinstance(i, int) or isinstance(i, bool):
        return "invalid"
    ext = obj.get("extended_tweet")
    full = ext.get("full_text") if isinstance(ext, dict) else None
    if not isinstance(obj.get("text"), str) and not isinstance(full, str):
        return "invalid"
    return None


def py_time(s):
    if not isinstance(s, str):
        return None
    for fmt in ("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%dT%H:%M:%S.%fZ", "%a %b %d %H:%M:%S %z %Y"):
        try:
            t = datetime.strptime(s, fmt)
            return (t if t.tzinfo else t.replace(tzinfo=timezone.utc)).timestamp()
        except ValueError:
            pass
    return None


def py_capture(lines):
    """Brute-force capture of feed lines: one record per accepted id."""
    out = {}
    for line in lines:
        if py_reason(line) is not None:
            continue
        o = json.loads(line)
        ext = o.get("extended_tweet") if isinstance(o.get("extended_tweet"), dict) else {}
        t = ext.get("full_text") if ext.get("full_text") is not None else o.get("text")
        if t is None:
            continue
        for a, b in tx.ENTITY_REPLACEMENTS:
            t = t.replace(a, b)
        t = t.replace(";", " ").replace("\\u", " ")
        low = tx.ascii_lower_text(t)
        kws = [k for k in tx.DEFAULT_KEYWORDS if tx.ascii_lower_text(k) in low]
        spam = "RT" in t or t.count("@") >= 2 or t.count("#") >= 3
        if o.get("lang") != "en" or not kws or spam:
            continue
        author = o.get("author") if isinstance(o.get("author"), dict) else {}
        out[o["id"]] = (t, ", ".join(kws), py_time(o.get("created_at")), author.get("screen_name"), o.get("source"),
                        o["id"], tx.LINK_PREFIX + str(o["id"]))
    return sorted(out.values(), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_reasons_match_python_json(spark, folder):
    lines = read_table(spark, data_dir(folder), "feed_lines")
    got = {r["line_id"]: r["reason"] for r in parse_feed_lines(lines).select("line_id", "reason").collect()}
    want = {r["line_id"]: py_reason(r["line"]) for r in lines.collect()}
    assert got == want


def test_made_up_feed_lines(spark):
    # Feed lines invented for the test, one per rule.
    lines = [
        '{"id": 1, "text": "Covid19 ok", "lang": "en", "created_at": "2020-04-01T10:22:03Z"}',
        '{"id":2,',
        '',
        '[1, 2]',
        '{"limit": {"track": 5}}',
        '{"id": "3", "text": "covid19"}',
        '{"id": 4, "extended_tweet": {"full_text": "only full covid19"}, "lang": "en"}',
        '{"id": 5, "text": null}',
        '"just a string"',
        '{"id": 6, "text": "covid19"} xyz',
        '{"id": 7, "text": "a"} {"id": 8, "text": "b"}',
        '{"id": 9, "text": "a"}, {"id": 10, "text": "b"}',
        "{'id': 11, 'text': 'covid19'}",
        '{"id": 12, "text": 123}',
        '{"id": 13, "text": {"a": 1}}',
        '{"id": 14, "text": "raw\ttab"}',
        '{"id": 15, "text": 7, "extended_tweet": {"full_text": "covid19"}}',
    ]
    df = spark.createDataFrame([(i, "f1", l) for i, l in enumerate(lines)], FEED_LINE)
    got = [r["reason"] for r in parse_feed_lines(df).orderBy("line_id").collect()]
    assert got == [None, "corrupt", "corrupt", "corrupt", "invalid", "invalid", None, "invalid", "corrupt",
                   "corrupt", "corrupt", "corrupt", "corrupt", "invalid", "invalid", "corrupt", None]
    ok = accepted_statuses(parse_feed_lines(df)).orderBy("id").collect()
    assert [r["id"] for r in ok] == [1, 4, 15]
    assert ok[2]["text"] is None
    assert ok[0]["created_at"].timestamp() == 1585736523


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_capture_matches_brute_force(spark, folder):
    got = stream_jobs.feed_capture(spark, data_dir(folder)).collect()
    lines = [r["line"] for r in read_table(spark, data_dir(folder), "feed_lines").orderBy("line_id").collect()]
    assert as_bag(got) == as_bag(py_capture(lines))
    assert len({r["tweet_id"] for r in got}) == len(got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bad_records_plus_accepted_cover_every_line(spark, folder):
    bad = stream_jobs.stream_bad_records(spark, data_dir(folder))
    lines = read_table(spark, data_dir(folder), "feed_lines")
    accepted = accepted_statuses(parse_feed_lines(lines)).count()
    assert bad.count() + accepted == lines.count()
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= {"corrupt", "invalid"}


def test_stream_capture_equals_batch(spark):
    folder = data_dir("sf0.01")
    streamed = stream_jobs.stream_capture(spark, folder).collect()
    batch = capture_jobs.captured_posts(spark, folder).collect()
    assert as_bag(streamed) == as_bag(batch)
    assert spark.conf.get(jobs.STATE_PROVIDER_CONF) == jobs.ROCKSDB_PROVIDER, "seen ids are kept on disk"


def test_restart_adds_no_duplicates(spark):
    """Two waves of landed files on one checkpoint give each accepted id exactly once."""
    lines = read_table(spark, data_dir("sf0.01"), "feed_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    run = new_run_dir(spark, "test_restart")
    landing = f"{run}/landing"
    lines.where(F.col("file_name").isin(names[: len(names) // 2])).write.parquet(f"{landing}/wave=1")
    stream_jobs.run_feed_capture(spark, stream_folder(spark, landing, "feed_lines"), f"{run}/job")
    first = read_capture_csv(spark, f"{run}/job/capture", CAPTURE_RECORD).count()
    stream_jobs.run_feed_capture(spark, stream_folder(spark, landing, "feed_lines"), f"{run}/job")
    assert read_capture_csv(spark, f"{run}/job/capture", CAPTURE_RECORD).count() == first, "a rerun with no new files adds nothing"
    lines.where(~F.col("file_name").isin(names[: len(names) // 2])).write.parquet(f"{landing}/wave=2")
    stream_jobs.run_feed_capture(spark, stream_folder(spark, landing, "feed_lines"), f"{run}/job")
    got = read_capture_csv(spark, f"{run}/job/capture", CAPTURE_RECORD).collect()
    whole = stream_jobs.feed_capture(spark, data_dir("sf0.01")).collect()
    assert as_bag(got) == as_bag(whole)


def test_keyword_counts_stream_equals_batch(spark):
    folder = data_dir("sf0.01")
    streamed = {r["keyword"]: r["posts"] for r in stream_jobs.stream_keyword_counts(spark, folder).collect()}
    cap = capture_records(read_table(spark, folder, "statuses"), keep=("keywords",))
    batch = {r[0]: r[1] for r in cap.select(F.explode("keywords")).groupBy("col").count().collect()}
    assert streamed == batch


def test_subscribe_keeps_rows_unchanged(spark):
    folder = data_dir("sf0.01")
    got = stream_jobs.stream_subscribe(spark, folder)
    statuses = read_table(spark, folder, "statuses")
    kept = statuses.where((F.col("lang") == "en") & tx.any_keyword(tx.full_text()))
    assert as_bag(got.collect()) == as_bag(kept.collect())


@pytest.mark.parametrize(("bound", "again"), [("3 days", [(1, 1), (2, 1), (3, 1)]), ("1 second", [(1, 1), (2, 1), (2, 2), (3, 1)])])
def test_bounded_capture_forgets_ids_after_the_bound(spark, bound, again):
    """Three landed waves on one checkpoint: a copy inside the bound is dropped, one after it is kept."""
    from textpulse.sources.schemas import CAPTURE_RECORD_ARRIVAL, STATUS

    t0 = datetime(2020, 4, 1, 12, 0, tzinfo=timezone.utc)

    def status(sid, received_at):
        # A made-up English keyword post; copies of one id share their content.
        return (sid, f"post {sid} about Covid19", None, (f"user{sid}",), t0, received_at, "web", "en")

    waves = [
        [status(1, t0), status(2, t0), status(1, t0 + timedelta(hours=1))],
        [status(3, t0 + timedelta(days=10))],
        [status(2, t0 + timedelta(days=10, minutes=1))],
    ]
    run = new_run_dir(spark, "test_bounded_capture")
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, STATUS).write.parquet(f"{run}/landing/wave={i}")
        q = jobs.start_bounded_capture(
            stream_folder(spark, f"{run}/landing", "statuses"), f"{run}/capture", f"{run}/checkpoint", bound=bound
        )
        jobs.await_query(q)
        time.sleep(2.5)
    captured = jobs.number_copies(spark.read.schema(CAPTURE_RECORD_ARRIVAL).parquet(f"{run}/capture"))
    assert sorted((r["tweet_id"], r["copy"]) for r in captured.collect()) == again


def test_windowed_capture_equals_batch_when_copies_come_within_the_bound(spark):
    folder = data_dir("sf0.01")
    windowed = stream_jobs.stream_capture_windowed(spark, folder)
    assert windowed.where(F.col("copy") > 1).count() == 0
    batch = capture_jobs.captured_posts(spark, folder).collect()
    assert as_bag(windowed.drop("received_at", "copy").collect()) == as_bag(batch)


@pytest.mark.parametrize("folder", FOLDERS)
def test_funnel_adds_up_and_matches_the_capture(spark, folder):
    statuses = read_table(spark, data_dir(folder), "statuses")
    funnel = {r["stage"]: r["statuses"] for r in capture_jobs.capture_funnel(spark, data_dir(folder)).collect()}
    assert sum(funnel.values()) == statuses.count()
    assert funnel["accepted"] == capture_jobs.captured_posts(spark, data_dir(folder)).count()


def test_funnel_counts_an_id_accepted_when_any_copy_passes(spark):
    from textpulse.operators.capture import capture_funnel
    from textpulse.sources.schemas import STATUS

    t0 = datetime(2020, 4, 1, tzinfo=timezone.utc)
    # Made-up copies of one status that disagree on language, plus one plain non-English post.
    rows = [
        (1, "about Covid19", None, ("a",), t0, t0, "web", "es"),
        (1, "about Covid19", None, ("a",), t0, t0 + timedelta(hours=1), "web", "en"),
        (2, "hola", None, ("b",), t0, t0, "web", "es"),
    ]
    df = spark.createDataFrame(rows, STATUS)
    got = {r["stage"]: r["statuses"] for r in capture_funnel(df).collect()}
    assert got == {"redelivery": 1, "not_english": 1, "no_text": 0, "no_keyword": 0, "spam": 0, "accepted": 1}
    assert capture_records(df).count() == 1


def test_stream_reads_a_table_stored_as_a_folder_of_parts(spark):
    from textpulse.sources.tables import stream_table

    table = read_table(spark, data_dir("sf0.01"), "statuses")
    run = new_run_dir(spark, "test_parts")
    table.repartition(3).write.parquet(f"{run}/data/statuses.parquet")
    q = (
        stream_table(spark, f"{run}/data", "statuses")
        .writeStream.format("parquet")
        .option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    jobs.await_query(q)
    assert spark.read.parquet(f"{run}/out").count() == table.count()


def _status(spark, tweet_id: int, received: str):
    # A status made up for the test.
    schema = read_table(spark, data_dir("sf0.001"), "statuses").schema
    at = datetime.fromisoformat(received).replace(tzinfo=timezone.utc)
    row = {"id": tweet_id, "text": f"covid19 news {tweet_id}", "created_at": at, "received_at": at, "lang": "en", "source": "web", "author": {"screen_name": "ann"}}
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema)], schema)


def test_bounded_capture_keeps_posts_that_land_late(spark):
    run = new_run_dir(spark, "test-late")
    for tweet_id, received in ((1, "2020-04-01"), (3, "2020-04-20"), (2, "2020-04-01")):
        _status(spark, tweet_id, received).write.mode("append").parquet(f"{run}/in")
        jobs.await_query(jobs.start_bounded_capture(stream_folder(spark, f"{run}/in", "statuses"), f"{run}/out", f"{run}/checkpoint"))
    assert sorted(r[0] for r in spark.read.parquet(f"{run}/out").select(F.col("tweet_id").cast("long")).collect()) == [1, 2, 3]


@pytest.mark.parametrize("left_behind", ["half", "whole"])
def test_keyword_counts_survive_an_interrupted_snapshot(spark, left_behind):
    run = new_run_dir(spark, "test-snapshot")
    _status(spark, 1, "2020-04-01").write.parquet(f"{run}/in")
    snapshot = spark.createDataFrame([("Covid19", 1)], "keyword string, posts long")
    # what a run that was cut off leaves behind: an empty or a complete snapshot of a batch not marked done
    (snapshot.limit(0) if left_behind == "half" else snapshot).write.parquet(f"{run}/counts/batch_id=0")
    jobs.await_query(jobs.start_keyword_counts(stream_folder(spark, f"{run}/in", "statuses"), f"{run}/counts", f"{run}/checkpoint"))
    assert {r["keyword"]: r["posts"] for r in jobs.read_latest_snapshot(spark, f"{run}/counts").collect()} == {"Covid19": 1}


def test_waiting_has_no_limit_unless_asked_for(spark):
    class Endless:
        name, waited, stopped = "endless", [], False

        def awaitTermination(self, timeout=None):
            self.waited.append(timeout)
            return None if timeout is None else False

        def exception(self):
            return None

        def stop(self):
            self.stopped = True

    query = Endless()
    jobs.await_query(query)
    assert query.waited == [None] and not query.stopped
    with pytest.raises(jobs.StreamFailed):
        jobs.await_query(query, 1)
    assert query.stopped


def test_capture_resumes_in_its_run_folder(spark):
    # Statuses made up for the test, landed in two waves.
    folder, run = (new_run_dir(spark, name) for name in ("test_resume_data", "test_resume_run"))
    land = lambda ids: (read_table(spark, data_dir("sf0.001"), "statuses").limit(1).drop("id", "lang", "text", "extended_tweet")
        .crossJoin(spark.createDataFrame([(i, "en", "about lockdown") for i in ids], "id LONG, lang STRING, text STRING"))
        .withColumn("extended_tweet", F.lit(None).cast("struct<full_text: string>"))
        .write.mode("append").parquet(f"{folder}/statuses.parquet"))
    captured = lambda: sorted(r["tweet_id"] for r in stream_jobs.stream_capture(spark, folder, run_dir=run, keywords=["LOCKdown"]).collect())
    land([1, 2])
    assert captured() == [1, 2]
    assert captured() == [1, 2]
    land([2, 3])
    assert captured() == [1, 2, 3]


def test_feed_files_give_the_same_capture_as_the_table(spark):
    folder, landing = data_dir("sf0.001"), new_run_dir(spark, "test_feed_files")
    read_table(spark, folder, "feed_lines").select("line").write.option("lineSep", "\n").text(landing)
    from_files = stream_jobs.feed_capture(spark, folder, feed_dir=landing)
    assert as_bag(from_files.collect()) == as_bag(stream_jobs.feed_capture(spark, folder).collect())
    rejected = stream_jobs.stream_bad_records(spark, folder, feed_dir=landing).select("reason", "line")
    assert as_bag(rejected.collect()) == as_bag(stream_jobs.stream_bad_records(spark, folder).select("reason", "line").collect())


def test_scoring_with_a_saved_model_trains_nothing(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "good" if i % 2 else "bad", float(i % 2)) for i in range(40)], "tweet_id LONG, text STRING, label DOUBLE")
    path = f"{new_run_dir(spark, 'test_model')}/model"
    search.refit(rows, search.candidate("NaiveBayes[1.0]")).write().save(path)
    monkeypatch.setattr(sentiment_jobs, "run_model_search", lambda *_, **__: pytest.fail("trained a model"))
    scored = stream_jobs.stream_score(spark, data_dir("sf0.001"), model_path=path)
    assert scored.count() == capture_records(read_table(spark, data_dir("sf0.001"), "statuses")).count()
