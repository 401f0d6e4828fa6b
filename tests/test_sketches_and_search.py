"""Bounds of the approximate jobs, and the laws of the model search and its reports."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from textpulse.functions.casts import utc_day
from textpulse.operators import capture as cap
from textpulse.operators import terms
from textpulse.plans import capture_jobs, sentiment_jobs, stream_jobs
from textpulse.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_terms_bounds(spark, folder):
    statuses = read_table(spark, data_dir(folder), "statuses")
    exact = Counter({r["term"]: r["count"] for r in terms.term_rows(terms.english_clean_statuses(statuses)).groupBy("term").count().collect()})
    n = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c150 = ranked[149] if len(ranked) >= 150 else 0
    got = {r["term"]: r["count"] for r in capture_jobs.approx_top_terms(spark, data_dir(folder)).collect()}
    assert len(got) <= 150
    for t, c in got.items():
        assert abs(c - exact[t]) <= 0.001 * n
    for t, c in exact.items():
        if c > c150 + 0.002 * n:
            assert t in got
        if c < c150 - 0.002 * n:
            assert t not in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_authors_bounds(spark, folder):
    captured = cap.captured_with_keywords(read_table(spark, data_dir(folder), "statuses"))
    exact = {r[0]: r[1] for r in captured.select(F.explode("keywords").alias("k"), "user").groupBy("k").agg(F.countDistinct("user")).collect()}
    got = {r["keyword"]: r["authors"] for r in capture_jobs.approx_distinct_authors(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        if e < 100:
            assert got[k] == e
        else:
            assert abs(got[k] - e) <= 0.02 * e


@pytest.fixture(scope="module")
def search_outputs(spark):
    folder = data_dir("sf0.01")
    return {
        "folds": sentiment_jobs.cross_validate(spark, folder).collect(),
        "board": sentiment_jobs.model_leaderboard(spark, folder).collect(),
        "summary": sentiment_jobs.sentiment_model_search(spark, folder).collect(),
        "test": sentiment_jobs.predict_sentiment(spark, folder),
        "report": {r["metric"]: r["value"] for r in sentiment_jobs.sentiment_test_report(spark, folder).collect()},
        "best_worst": {r["role"]: r for r in sentiment_jobs.best_worst_model(spark, folder).collect()},
    }


def test_search_laws(spark, search_outputs):
    folds, board, summary = search_outputs["folds"], search_outputs["board"], search_outputs["summary"]
    assert len(folds) == 21 and all(0.0 <= r["auc"] <= 1.0 for r in folds)
    assert sorted(r["rank"] for r in board) == list(range(1, 8))
    top = max(board, key=lambda r: (r["mean_auc"], -r["grid_index"]))
    assert summary[0]["candidate"] == top["candidate"] and summary[0]["mean_auc"] == pytest.approx(top["mean_auc"])
    assert summary[0]["train_rows"] >= 500 and summary[0]["test_auc"] > 0.65
    bw = search_outputs["best_worst"]
    assert bw["best"]["mean_auc"] >= bw["worst"]["mean_auc"] and bw["best"]["grid_index"] == top["grid_index"]


def test_calibration_covers_the_test_rows(spark, search_outputs):
    cal = sentiment_jobs.model_calibration(spark, data_dir("sf0.01")).collect()
    assert sum(r["rows"] for r in cal) == search_outputs["test"].count()
    assert all(r["lower"] <= r["mean_probability"] <= r["upper"] and 0 <= r["positive_share"] <= 1 for r in cal)


def test_test_report_laws(spark, search_outputs):
    rep = search_outputs["report"]
    n = search_outputs["test"].count()
    assert rep["correct"] + rep["incorrect"] == n
    assert rep["actual 1"] + rep["actual 0"] == n == rep["predicted 1"] + rep["predicted 0"]
    assert rep["roc_auc"] > 0.65
    assert search_outputs["summary"][0]["test_rows"] == n


def test_scoring_jobs_cover_their_rows(spark, search_outputs):
    folder = data_dir("sf0.01")
    scored = stream_jobs.stream_score(spark, folder)
    captured = capture_jobs.captured_posts(spark, folder)
    assert sorted(r[0] for r in scored.select("tweet_id").collect()) == sorted(r[0] for r in captured.select("tweet_id").collect())
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    by_kw = stream_jobs.sentiment_by_keyword(spark, folder)
    daily = capture_jobs.keyword_daily_counts(spark, folder)
    assert sorted(by_kw.select("keyword", "day", "posts").collect()) == sorted(daily.collect())
    assert by_kw.where((F.col("positive") < 0) | (F.col("positive") > F.col("posts"))).count() == 0
    per_day = scored.join(captured.select("tweet_id", utc_day("date").alias("day")), "tweet_id").groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("prediction") == 1.0).alias("positive")
    )
    share = stream_jobs.sentiment_daily_share(spark, folder)
    assert sorted(share.select("day", "posts", "positive").collect()) == sorted(per_day.collect())
    assert share.where(~((F.col("share_low") <= F.col("share")) & (F.col("share") <= F.col("share_high")))).count() == 0
    log = read_table(spark, folder, "capture_log")
    file_scores = stream_jobs.capture_file_scoring(spark, folder)
    assert file_scores.count() == log.count()
    assert file_scores.where(F.col("probability").isNull()).count() == log.where(F.col("tweet").isNull()).count()
