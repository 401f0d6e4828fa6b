"""Physical plans: native expressions, bounded broadcasts, top-k planning, pushed-down scans."""

from __future__ import annotations

import pytest

from conftest import data_dir
from textpulse.plans import capture_jobs, case_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


TEXT_JOBS = [
    capture_jobs.top_terms,
    capture_jobs.clean_posts,
    capture_jobs.match_keywords,
    capture_jobs.spam_filter,
    capture_jobs.keyword_top_terms,
    capture_jobs.capture_funnel,
    capture_jobs.capture_typed_read,
]


@pytest.mark.parametrize("job", TEXT_JOBS, ids=lambda j: j.__name__)
def test_text_jobs_stay_in_the_jvm(spark, job):
    df = job(spark, data_dir("sf0.01"))
    df.collect()
    p = plan(df)
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "*(" in p, "whole-stage code generation spans the text expressions"


@pytest.mark.parametrize("job", [case_jobs.country_totals, case_jobs.world_case_map, case_jobs.state_case_map], ids=lambda j: j.__name__)
def test_code_tables_are_broadcast(spark, job):
    p = plan(job(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "SortMergeJoin" not in p


def test_recent_reports_plan_as_top_k(spark):
    df = case_jobs.top_k_recent(spark, data_dir("sf0.01"))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_language_filter_reaches_the_scan(spark):
    df = capture_jobs.top_terms(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in text
    assert "ReadSchema: struct<id:bigint,text:string,extended_tweet:struct<full_text:string>,lang:string>" in text


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [capture_jobs.top_terms, capture_jobs.captured_posts, capture_jobs.spam_filter], ids=lambda j: j.__name__)
def test_status_text_is_decoded_once(spark, job):
    """The decoding chain appears once in the plan, not once per rule that reads the text."""
    text = optimized(job(spark, data_dir("sf0.01")))
    assert text.count("&amp;") == 1


def test_capture_keeps_the_language_filter_at_the_scan(spark):
    df = capture_jobs.captured_posts(spark, data_dir("sf0.01"))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in df._jdf.queryExecution().sparkPlan().toString()


def test_feed_lines_are_parsed_once(spark):
    from textpulse.sources.feed import accepted_statuses, parse_feed_lines
    from textpulse.sources.tables import read_table

    df = accepted_statuses(parse_feed_lines(read_table(spark, data_dir("sf0.01"), "feed_lines")))
    assert optimized(df).count("from_json(") == 1


def test_funnel_aggregates_by_hashing(spark):
    df = capture_jobs.capture_funnel(spark, data_dir("sf0.01"))
    p = df._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in p and "HashAggregate" in p


def test_daily_counts_aggregate_by_hashing(spark):
    df = capture_jobs.daily_capture_counts(spark, data_dir("sf0.01"))
    p = df._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in p
