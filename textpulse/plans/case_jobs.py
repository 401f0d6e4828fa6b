"""Jobs of the case-report workflow: summary payloads, daily timelines, province reports.

Each job is ``job(spark, data_dir) -> DataFrame``; SQL constants state the same results for
the DuckDB checks in the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textpulse.operators import cases
from textpulse.sources.landed import read_province_reports, read_summary_responses, read_timeline_responses
from textpulse.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def global_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.global_summary(_t(spark, data_dir, "summary_payloads"))


def country_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.country_entries(_t(spark, data_dir, "summary_payloads"))


def year_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = cases.year_entries(cases.country_entries(_t(spark, data_dir, "summary_payloads")))
    return entries.select("payload_id", "country", "total_confirmed")


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.country_totals(_t(spark, data_dir, "summary_payloads"), _t(spark, data_dir, "country_codes"))


def latest_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.latest_country_totals(_t(spark, data_dir, "summary_payloads"), _t(spark, data_dir, "country_codes"))


def world_case_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.world_case_map(_t(spark, data_dir, "summary_payloads"), _t(spark, data_dir, "country_codes"))


def cast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.cast_counts(_t(spark, data_dir, "timeline_points"))


def count_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.count_cast_rejects(_t(spark, data_dir, "timeline_points"))


def cases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.cases_by_date(_t(spark, data_dir, "timeline_points"))


def cases_vs_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.cases_vs_recovered(_t(spark, data_dir, "timeline_points"))


def latest_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.latest_per_province(_t(spark, data_dir, "province_reports"))


def province_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.province_daily_growth(_t(spark, data_dir, "province_reports"))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.sort_by_date(_t(spark, data_dir, "province_reports"))


def top_k_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.top_k_recent(_t(spark, data_dir, "province_reports"))


def state_case_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.state_case_map(_t(spark, data_dir, "province_reports"), _t(spark, data_dir, "state_codes"))


def map_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places with counts but no code, and coded places without a count, on both maps."""
    return cases.map_gaps(*[_t(spark, data_dir, name) for name in ("summary_payloads", "province_reports", "country_codes", "state_codes")])


def case_dashboard(spark: SparkSession, data_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Every point of the dashboard's charts, from the service's responses and the code tables of ``data_dir``.

    ``feed_dir`` (by default ``responses`` in the data folder) has folders ``summary``, ``timeline`` and
    ``provinces`` with one response per line.
    """
    responses = feed_dir or f"{data_dir}/responses"
    return cases.case_dashboard(
        read_summary_responses(spark, f"{responses}/summary"),
        read_timeline_responses(spark, f"{responses}/timeline", multi_line=False),
        read_province_reports(spark, f"{responses}/provinces", multi_line=False),
        _t(spark, data_dir, "country_codes"),
        _t(spark, data_dir, "state_codes"),
    )


# ---- the same results in SQL ------------------------------------------------------------

_ENTRIES = (
    "SELECT payload_id, fetched_at, e.country, e.country_code, e.total_confirmed, e.new_confirmed, e.date "
    "FROM (SELECT payload_id, fetched_at, unnest(countries) AS e FROM summary_payloads)"
)

GLOBAL_CASE_SUMMARY_SQL = (
    "SELECT payload_id, fetched_at, global.total_confirmed AS total_confirmed, "
    "global.new_confirmed AS new_confirmed, global.total_deaths AS total_deaths FROM summary_payloads"
)
COUNTRY_ENTRIES_SQL = _ENTRIES
YEAR_FILTER_SQL = f"SELECT payload_id, country, total_confirmed FROM ({_ENTRIES}) WHERE contains(date, '2020')"
COUNTRY_TOTALS_SQL = (
    f"SELECT e.payload_id, c.code AS country, e.total_confirmed AS value FROM ({_ENTRIES}) e "
    "JOIN country_codes c ON c.country = e.country WHERE contains(e.date, '2020')"
)
WORLD_CASE_MAP_SQL = (
    f"WITH newest AS (SELECT payload_id FROM summary_payloads ORDER BY fetched_at DESC, payload_id DESC LIMIT 1) "
    f"SELECT c.code AS country, e.total_confirmed AS value FROM ({_ENTRIES}) e "
    "JOIN newest n ON n.payload_id = e.payload_id "
    "JOIN country_codes c ON c.country = e.country WHERE contains(e.date, '2020')"
)
LATEST_COUNTRY_TOTALS_SQL = (
    f"WITH cand AS (SELECT DISTINCT c.code, e.country, e.total_confirmed, e.fetched_at, e.payload_id "
    f"FROM ({_ENTRIES}) e JOIN country_codes c ON c.country = e.country WHERE contains(e.date, '2020')), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, payload_id DESC, "
    "total_confirmed DESC NULLS LAST, country ASC) AS rn FROM cand) "
    "SELECT code, country, total_confirmed, fetched_at FROM r WHERE rn = 1"
)

_CAST = (
    "CASE WHEN regexp_full_match({c}, ' *([+-]?[0-9]+)([.][0-9]*)? *') "
    "THEN TRY_CAST(regexp_extract({c}, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END"
)
CAST_COUNTS_SQL = (
    "SELECT point_id, country_code, area, date, "
    + ", ".join(f"{_CAST.format(c=c)} AS {c}" for c in cases.COUNT_COLUMNS)
    + " FROM timeline_points"
)
COUNT_CAST_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT point_id, '{c}' AS \"column\", {c} AS value FROM timeline_points "
    f"WHERE {c} IS NOT NULL AND trim({c}, ' ') <> '' AND ({_CAST.format(c=c)}) IS NULL"
    for c in cases.COUNT_COLUMNS
)
CASES_BY_DATE_SQL = f"SELECT date, CAST(sum(cases) AS BIGINT) AS cases FROM ({CAST_COUNTS_SQL}) GROUP BY date"
CASES_VS_RECOVERED_SQL = (
    f"SELECT date, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(recovered) AS BIGINT) AS recovered "
    f"FROM ({CAST_COUNTS_SQL}) GROUP BY date"
)

_INSTANT = "try_strptime(replace(date, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z'])"
LATEST_PER_STATE_SQL = (
    f"SELECT province, report_id, confirmed, date FROM (SELECT *, row_number() OVER (PARTITION BY province "
    f"ORDER BY {_INSTANT} DESC NULLS LAST, report_id DESC) AS rn FROM province_reports) WHERE rn = 1"
)
SORT_BY_DATE_SQL = (
    "SELECT report_id, country, province, confirmed, status, date FROM province_reports ORDER BY date DESC NULLS LAST"
)
TOP_K_RECENT_SQL = (
    "SELECT report_id, country, province, confirmed, status, date FROM province_reports "
    "ORDER BY date DESC NULLS LAST, province DESC NULLS LAST, report_id DESC LIMIT 56"
)
STATE_CASE_MAP_SQL = (
    f"SELECT s.code AS state, l.confirmed AS value FROM ({LATEST_PER_STATE_SQL}) l "
    "JOIN state_codes s ON s.state = l.province"
)
PROVINCE_DAILY_GROWTH_SQL = (
    f"WITH r AS (SELECT province, report_id, confirmed, {_INSTANT} AS instant FROM province_reports "
    "WHERE confirmed IS NOT NULL), d AS (SELECT province, CAST(timezone('UTC', instant) AS DATE) AS day, confirmed, "
    "row_number() OVER (PARTITION BY province, CAST(timezone('UTC', instant) AS DATE) ORDER BY instant DESC, report_id DESC) AS rn "
    "FROM r WHERE instant IS NOT NULL), g AS (SELECT province, day, confirmed, "
    "lag(day) OVER (PARTITION BY province ORDER BY day) AS previous_day, "
    "lag(confirmed) OVER (PARTITION BY province ORDER BY day) AS previous_confirmed FROM d WHERE rn = 1) "
    "SELECT *, confirmed - previous_confirmed AS change FROM g"
)
