"""Jobs that run again and again, and reports that join posts with cases: small inputs with known results."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from conftest import as_bag, data_dir
from textpulse.functions import text as tx
from textpulse.models import search
from textpulse.operators import cases, terms
from textpulse.operators.archive import merge_posts, read_archive
from textpulse.operators.capture import first_captured
from textpulse.plans import sentiment_jobs, stream_jobs
from textpulse.sources.tables import read_table
from textpulse.streaming.jobs import read_recorded_capture


def status(number: int, text: str = "news on Covid19", **more) -> str:
    """A feed line made up for the tests."""
    return json.dumps({"id": number, "text": text, "lang": "en", "created_at": "2020-04-01T10:00:00Z", **more})


FEED = {
    "a.jsonl": [status(1), status(2), "", "{broken", status(2)],
    "b.jsonl": [status(2), status(3), '{"limit": 5}', status(4, "no keyword")],
    "c.jsonl": [status(1), status(5), status(3), "[]"],
}
LEDGER = [("a.jsonl", 5, 2, 0, 2), ("b.jsonl", 4, 0, 1, 1), ("c.jsonl", 4, 1, 0, 1)]


def land(folder, *names, end="\n"):
    folder.mkdir(exist_ok=True)
    for name in names:
        (folder / name).write_bytes("".join(line + end for line in FEED[name]).encode())


@pytest.mark.parametrize("runs, end", [([["a.jsonl", "b.jsonl", "c.jsonl"]], "\n"), ([["a.jsonl"], ["b.jsonl", "c.jsonl"], []], "\r\n"), ([["c.jsonl"], ["b.jsonl"], ["a.jsonl"]], "\r")])
def test_ledger_does_not_depend_on_runs(spark, tmp_path, runs, end):
    run, feed = str(tmp_path / "run"), tmp_path / "feed"
    for names in runs:
        land(feed, *names, end=end)
        ledger = stream_jobs.scheduled_feed_capture(spark, str(feed), run)
    assert sorted(map(tuple, ledger.collect())) == LEDGER
    assert sorted(r["tweet_id"] for r in read_recorded_capture(spark, run).collect()) == [1, 2, 3, 5]
    rejected = spark.read.parquet(f"{run}/quarantine").select("file_name", "reason", "line").collect()
    assert sorted(map(tuple, rejected)) == [("a.jsonl", "corrupt", ""), ("a.jsonl", "corrupt", "{broken"), ("b.jsonl", "invalid", '{"limit": 5}'), ("c.jsonl", "corrupt", "[]")]


def test_ledger_of_an_empty_folder(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    assert stream_jobs.scheduled_feed_capture(spark, str(tmp_path / "feed"), str(tmp_path / "run")).count() == 0


def test_first_received_accepted_copy_counts(spark):
    rows = [(1, 3, "late Covid19"), (1, 2, "early Covid19"), (1, 1, "earliest, but without the word"), (2, 1, "x"), (3, 9, "only Coronavirus")]
    made_up = spark.createDataFrame([(i, t, None, ("me",), None, None, "en", at) for i, at, t in rows], "id long, text string, extended_tweet struct<full_text: string>, author struct<screen_name: string>, created_at timestamp, source string, lang string, at int")
    found = first_captured(made_up, received="at", keep=("at",))
    assert sorted((r["tweet_id"], r["tweet"], r["at"]) for r in found.collect()) == [(1, "early Covid19", 2), (3, "only Coronavirus", 9)]
    assert "at" not in first_captured(made_up, received="at").columns


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_takes_each_post_from_its_first_source(spark, folder, tmp_path):
    data, run = data_dir(folder), str(tmp_path)
    archive = [tuple(r) for r in stream_jobs.capture_archive(spark, data, run).collect()]
    saved, stream, feed = stream_jobs.csv_sink_roundtrip(spark, data), stream_jobs.stream_capture(spark, data), stream_jobs.feed_capture(spark, data)
    want = {}
    for source in (saved, stream, feed):
        for row in source.collect():
            want.setdefault(row["tweet_url"], tuple(row))
    assert as_bag(archive) == as_bag(want.values())
    assert as_bag(stream_jobs.capture_archive(spark, data, run).collect()) == as_bag(archive)


def test_archive_keeps_what_it_holds(spark, tmp_path):
    posts = lambda *rows: spark.createDataFrame([(t, "", None, "me", None, i, u) for t, i, u in rows], "tweet string, matched_keywords string, date timestamp, user string, source string, tweet_id long, tweet_url string")
    folder = str(tmp_path / "archive")
    merge_posts(posts(("first", 1, "u1"), ("first", 1, "u1"), (None, 2, "u2"), ("", 3, "u3"), ("lost", 4, None)), folder)
    merge_posts(posts(("second", 1, "u1"), ("new", 5, "u5"), ("full", 2, "u2")), folder)
    assert sorted((r["tweet_url"], r["tweet"]) for r in read_archive(spark, folder).collect()) == [("u1", "first"), ("u2", None), ("u3", ""), ("u5", "new")]


def test_backfill_joins_a_running_capture_once(spark, tmp_path):
    data, run = data_dir("sf0.01"), str(tmp_path)
    before = {r["tweet_id"] for r in stream_jobs.stream_capture(spark, data, run).collect()}
    first = {r["tweet_id"] for r in stream_jobs.keyword_backfill(spark, data, run, ["covid-19"]).collect()}
    both = stream_jobs.keyword_backfill(spark, data, run).collect()
    added = {r["tweet_id"] for r in both}
    assert first <= added and not added & before
    assert all(set(r["matched_keywords"].split(", ")) <= set(stream_jobs.ADDED_KEYWORDS) for r in both)
    whole = [r["tweet_id"] for r in stream_jobs.whole_capture(spark, run).collect()]
    assert len(whole) == len(set(whole)) and set(whole) == before | added
    full = first_captured(read_table(spark, data, "statuses"), [*tx.DEFAULT_KEYWORDS, *stream_jobs.ADDED_KEYWORDS])
    assert {r["tweet_id"] for r in full.collect()} == before | added


def test_cases_of_one_day_are_added_across_spellings(spark):
    points = [("4/5/20", "3"), ("04/05/20", "4."), ("4/6/20", "n/a"), ("13/1/20", "5"), ("2020-04-07", "6"), ("4/8/20\n", "7"), ("12/31/20", " 8 ")]
    table = spark.createDataFrame([(i, "x", "y", d, c, None, None) for i, (d, c) in enumerate(points)], "point_id long, country_code string, area string, date string, cases string, deaths string, recovered string")
    assert sorted(map(tuple, cases.cases_by_day(table).collect())) == [(date(2020, 4, 5), 7), (date(2020, 12, 31), 8)]


def test_lagged_correlation_equals_numpy(spark):
    rng, start = np.random.default_rng(3), date(2020, 3, 1)
    daily = {start + timedelta(i): int(c) for i, c in enumerate(rng.integers(0, 90, 20)) if i % 7}
    posts = {start + timedelta(i): (int(n), 0.5 if i > 16 else float(m)) for i, (n, m) in enumerate(zip(rng.integers(1, 9, 21), rng.random(21))) if i % 5}
    found = cases.lagged_correlation(spark.createDataFrame(list(daily.items()), "day date, cases long"), spark.createDataFrame([(d, *v) for d, v in posts.items()], "day date, posts long, mood double"), 19)
    rows = {r["lag"]: r for r in found.collect()}
    assert sorted(rows) == list(range(20))
    for lag, row in rows.items():
        pairs = [(c, *posts[d + timedelta(lag)]) for d, c in daily.items() if d + timedelta(lag) in posts]
        assert row["days"] == len(pairs)
        for place, name in ((1, "posts_corr"), (2, "mood_corr")):
            sides = [p[0] for p in pairs], [p[place] for p in pairs]
            if min(len(set(s)) for s in sides) < 2:
                assert row[name] is None
            else:
                assert row[name] == pytest.approx(np.corrcoef(*sides)[0, 1])


def test_clouds_count_terms_by_prediction(spark):
    posts = [("Stay home stay safe", 1.0), ("stay; HOME! https://x.y/z", 0.0), ("RT stay", 0.0), (None, 1.0), ("the and", 1.0), ("home", 0.0), ("home", 0.0)]
    found = terms.sentiment_word_clouds(spark.createDataFrame(posts, "tweet string, prediction double"), 2)
    assert sorted(map(tuple, found.collect())) == [("negative", "home", 3, 1.0, 4), ("negative", "stay", 1, 1 / 3, 3), ("positive", "home", 1, 0.5, 4), ("positive", "stay", 2, 1.0, 3)]


def test_reports_train_nothing_when_given_a_model(spark, tmp_path, monkeypatch):
    rows = search.labelled_rows(read_table(spark, data_dir("sf0.001"), "training_posts"))
    model = str(tmp_path / "model")
    search.refit(rows, search.candidate("NaiveBayes[1.0]")).write().save(model)
    monkeypatch.setattr(sentiment_jobs, "run_model_search", lambda *a, **b: pytest.fail("trained a model"))
    data = data_dir("sf0.01")
    lags = stream_jobs.outbreak_mood_lag(spark, data, model_path=model).collect()
    assert [r["lag"] for r in sorted(lags)] == list(range(15)) and all(abs(r["mood_corr"]) <= 1 for r in lags)
    clouds = stream_jobs.sentiment_word_clouds(spark, data, model_path=model).collect()
    sizes = Counter(r["sentiment"] for r in clouds)
    assert set(sizes) == {"negative", "positive"} and max(sizes.values()) <= 150
    both = Counter(r["term"] for r in clouds)
    for term in [t for t, n in both.items() if n == 2]:
        assert len({r["total"] for r in clouds if r["term"] == term}) == 1 and sum(r["count"] for r in clouds if r["term"] == term) == next(r["total"] for r in clouds if r["term"] == term)


def test_trending_ranks_by_exact_shares(spark):
    day = lambda n: datetime(2020, 4, 6, 23, tzinfo=timezone.utc) + timedelta(n)
    posts = [(day(0), "alpha beta beta"), (day(6), "alpha"), (day(7), "beta gamma"), (day(9), "the"), (day(13), "delta beta"), (day(21), "alone")]
    found = terms.trending_terms(spark.createDataFrame(posts, "date timestamp, tweet string"))
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [
        (date(2020, 4, 13), 1, "delta", 1, 0, pytest.approx(1 / 3)), (date(2020, 4, 13), 2, "gamma", 1, 0, pytest.approx(1 / 3)), (date(2020, 4, 13), 3, "beta", 2, 1, pytest.approx(1 / 6))]
