"""Each job with a SQL statement of its result returns the same rows as that SQL under DuckDB.

Runs on sf0.01 and on the small copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from conftest import as_bag, data_dir, duck_for
from textpulse.plans import capture_jobs as cj
from textpulse.plans import case_jobs as kj
from textpulse.plans import sentiment_jobs as sj
from textpulse.plans import stream_jobs as st

PAIRS = {
    "full_text": (cj.full_text, cj.FULL_TEXT_SQL),
    "decode_entities": (cj.decode_entities, cj.DECODE_ENTITIES_SQL),
    "scrub_delimiters": (cj.scrub_delimiters, cj.SCRUB_DELIMITERS_SQL),
    "match_keywords": (cj.match_keywords, cj.MATCH_KEYWORDS_SQL),
    "post_fields": (cj.post_fields, cj.POST_FIELDS_SQL),
    "spam_filter": (cj.spam_filter, cj.SPAM_FILTER_SQL),
    "status_dedupe": (cj.status_dedupe, cj.STATUS_DEDUPE_SQL),
    "captured_posts": (cj.captured_posts, cj.CAPTURED_POSTS_SQL),
    "capture_sources": (cj.capture_sources, cj.CAPTURE_SOURCES_SQL),
    "capture_funnel": (cj.capture_funnel, cj.CAPTURE_FUNNEL_SQL),
    "daily_capture_counts": (cj.daily_capture_counts, cj.DAILY_CAPTURE_COUNTS_SQL),
    "keyword_daily_counts": (cj.keyword_daily_counts, cj.KEYWORD_DAILY_COUNTS_SQL),
    "top_terms": (cj.top_terms, cj.TOP_TERMS_SQL),
    "keyword_top_terms": (cj.keyword_top_terms, cj.KEYWORD_TOP_TERMS_SQL),
    "daily_top_hashtags": (cj.daily_top_hashtags, cj.DAILY_TOP_HASHTAGS_SQL),
    "trending_terms": (cj.trending_terms, cj.TRENDING_TERMS_SQL),
    "keyword_backfill": (st.keyword_backfill, st.KEYWORD_BACKFILL_SQL),
    "model_vocabulary_coverage": (sj.model_vocabulary_coverage, sj.MODEL_VOCABULARY_COVERAGE_SQL),
    "capture_typed_read": (cj.capture_typed_read, cj.CAPTURE_TYPED_READ_SQL),
    "csv_sink_roundtrip": (st.csv_sink_roundtrip, cj.CAPTURE_TYPED_READ_SQL),
    "remove_pattern": (cj.remove_pattern, cj.REMOVE_PATTERN_SQL),
    "strip_urls": (cj.strip_urls, cj.STRIP_URLS_SQL),
    "drop_retweets": (cj.drop_retweets, cj.DROP_RETWEETS_SQL),
    "strip_special_chars": (cj.strip_special_chars, cj.STRIP_SPECIAL_CHARS_SQL),
    "normalize_whitespace": (cj.normalize_whitespace, cj.NORMALIZE_WHITESPACE_SQL),
    "clean_posts": (cj.clean_posts, cj.CLEAN_POSTS_SQL),
    "capture_word_cloud": (cj.capture_word_cloud, cj.CAPTURE_WORD_CLOUD_SQL),
    "global_case_summary": (kj.global_case_summary, kj.GLOBAL_CASE_SUMMARY_SQL),
    "country_entries": (kj.country_entries, kj.COUNTRY_ENTRIES_SQL),
    "year_filter": (kj.year_filter, kj.YEAR_FILTER_SQL),
    "country_totals": (kj.country_totals, kj.COUNTRY_TOTALS_SQL),
    "world_case_map": (kj.world_case_map, kj.WORLD_CASE_MAP_SQL),
    "latest_country_totals": (kj.latest_country_totals, kj.LATEST_COUNTRY_TOTALS_SQL),
    "cast_counts": (kj.cast_counts, kj.CAST_COUNTS_SQL),
    "count_cast_rejects": (kj.count_cast_rejects, kj.COUNT_CAST_REJECTS_SQL),
    "cases_by_date": (kj.cases_by_date, kj.CASES_BY_DATE_SQL),
    "cases_vs_recovered": (kj.cases_vs_recovered, kj.CASES_VS_RECOVERED_SQL),
    "latest_per_state": (kj.latest_per_state, kj.LATEST_PER_STATE_SQL),
    "province_daily_growth": (kj.province_daily_growth, kj.PROVINCE_DAILY_GROWTH_SQL),
    "sort_by_date": (kj.sort_by_date, kj.SORT_BY_DATE_SQL),
    "top_k_recent": (kj.top_k_recent, kj.TOP_K_RECENT_SQL),
    "state_case_map": (kj.state_case_map, kj.STATE_CASE_MAP_SQL),
    "training_drop_nulls": (sj.training_drop_nulls, sj.TRAINING_DROP_NULLS_SQL),
    "training_row_counts": (sj.training_row_counts, sj.TRAINING_ROW_COUNTS_SQL),
    "training_class_counts": (sj.training_class_counts, sj.TRAINING_CLASS_COUNTS_SQL),
    "train_val_test_split": (sj.train_val_test_split, sj.TRAIN_VAL_TEST_SPLIT_SQL),
    "index_labels": (sj.index_labels, sj.INDEX_LABELS_SQL),
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]

_DUCKS: dict = {}


def _duck(folder: str):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(data_dir(folder))
    return _DUCKS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, name, folder):
    job, sql = PAIRS[name]
    got = job(spark, data_dir(folder)).collect()
    want = _duck(folder).execute(sql).fetchall()
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sorted_report_order(spark, folder):
    """The newest-first sort returns date texts in non-increasing order, NULLs last."""
    dates = [r["date"] for r in kj.sort_by_date(spark, data_dir(folder)).collect()]
    present = [d for d in dates if d is not None]
    assert present == sorted(present, reverse=True)
    assert dates[: len(present)] == present
