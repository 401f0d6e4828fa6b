"""Case-count reports: summary payloads, daily timelines and province status reports.

Joins to the code tables go through ``joins.join_code_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.casts import count_is_rejected, count_to_int, iso_utc_time, utc_day
from textpulse.functions.text import ascii_lower
from textpulse.operators.joins import join_code_table

YEAR_TEXT = "2020"
COUNT_COLUMNS = ("cases", "deaths", "recovered")
RECENT_REPORTS = 56


# ---- summary payloads -------------------------------------------------------------------

def global_summary(payloads: DataFrame) -> DataFrame:
    """One row per payload with the three world totals (NULL when the object is missing)."""
    return payloads.select(
        "payload_id",
        "fetched_at",
        F.col("global.total_confirmed").alias("total_confirmed"),
        F.col("global.new_confirmed").alias("new_confirmed"),
        F.col("global.total_deaths").alias("total_deaths"),
    )


def country_entries(payloads: DataFrame) -> DataFrame:
    """One row per element of every payload's ``countries`` array, values as given."""
    return payloads.select("payload_id", "fetched_at", F.inline("countries"))


def year_entries(entries: DataFrame, year: str = YEAR_TEXT) -> DataFrame:
    """Entries whose date text contains the year (NULL dates dropped)."""
    return entries.where(F.col("date").contains(year))


def newest_payload(payloads: DataFrame) -> DataFrame:
    """The payload with the latest fetched_at, ties to the highest payload_id (one row)."""
    newest = payloads.agg(F.max(F.struct("fetched_at", "payload_id")).alias("k")).select(
        F.col("k.payload_id").alias("payload_id")
    )
    # One row by construction, so the broadcast is bounded.
    return payloads.join(F.broadcast(newest), "payload_id", "left_semi")


def coded_totals(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Entries joined to country codes on the exact country text: (payload_id, country=code, value)."""
    joined = join_code_table(entries, codes, entries["country"] == codes["country"])
    return joined.select(entries["payload_id"], codes["code"].alias("country"), entries["total_confirmed"].alias("value"))


def world_case_map(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """(country=code, value) for the 2020-dated entries of the newest payload."""
    entries = year_entries(country_entries(newest_payload(payloads)))
    return coded_totals(entries, codes).select("country", "value")


def country_totals(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    return coded_totals(year_entries(country_entries(payloads)), codes)


def latest_country_totals(payloads: DataFrame, codes: DataFrame) -> DataFrame:
    """Per code, the 2020 entry of the newest payload (then larger total, then smaller name)."""
    entries = year_entries(country_entries(payloads)).select(
        "payload_id", "fetched_at", "country", "total_confirmed"
    )
    joined = join_code_table(entries, codes, entries["country"] == codes["country"]).select(
        codes["code"], entries["country"], entries["total_confirmed"], entries["fetched_at"], entries["payload_id"]
    )
    w = Window.partitionBy("code").orderBy(
        F.col("fetched_at").desc(),
        F.col("payload_id").desc(),
        F.col("total_confirmed").desc_nulls_last(),
        F.col("country").asc(),
    )
    picked = joined.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
    return picked.select("code", "country", "total_confirmed", "fetched_at")


# ---- daily timeline ---------------------------------------------------------------------

def cast_counts(points: DataFrame) -> DataFrame:
    return points.select(
        "point_id", "country_code", "area", "date", *[count_to_int(c).alias(c) for c in COUNT_COLUMNS]
    )


def count_cast_rejects(points: DataFrame) -> DataFrame:
    """(point_id, column, value) for every count text that is present but does not cast."""
    stack = ", ".join(f"'{c}', `{c}`" for c in COUNT_COLUMNS)
    long = points.select("point_id", F.expr(f"stack({len(COUNT_COLUMNS)}, {stack}) as (column, value)"))
    return long.where(count_is_rejected("value"))


def cases_by_date(points: DataFrame) -> DataFrame:
    return cast_counts(points).groupBy("date").agg(F.sum("cases").alias("cases"))


def cases_vs_recovered(points: DataFrame) -> DataFrame:
    return cast_counts(points).groupBy("date").agg(F.sum("cases").alias("cases"), F.sum("recovered").alias("recovered"))


# ---- province reports -------------------------------------------------------------------

def latest_per_province(reports: DataFrame) -> DataFrame:
    """(province, report_id, confirmed, date) of each province's newest report.

    Newest is the latest parsed instant, ties to the highest report_id; the max of a struct
    whose first fields are the ordering keys picks it in one partial aggregation.
    """
    keyed = reports.select(
        "province",
        F.struct(iso_utc_time("date").alias("at"), "report_id", "confirmed", "date").alias("r"),
    )
    newest = keyed.groupBy("province").agg(F.max("r").alias("r"))
    return newest.select("province", "r.report_id", "r.confirmed", "r.date")


def sort_by_date(reports: DataFrame) -> DataFrame:
    """All reports, newest date text first (binary text order), NULL dates last.

    ``report_id`` breaks ties so that the range partitioner behind the sort can split a date
    that holds a large share of the reports across several tasks.
    """
    return reports.orderBy(F.col("date").desc_nulls_last(), F.col("report_id").desc_nulls_last())


def top_k_recent(reports: DataFrame, k: int = RECENT_REPORTS) -> DataFrame:
    """The k first reports by date text, then province, then report_id, all descending."""
    return reports.orderBy(
        F.col("date").desc_nulls_last(), F.col("province").desc_nulls_last(), F.col("report_id").desc_nulls_last()
    ).limit(k)


def state_case_map(reports: DataFrame, state_codes: DataFrame) -> DataFrame:
    """(state=code, value=confirmed) of each province's newest report, joined to state codes."""
    latest = latest_per_province(reports)
    joined = join_code_table(latest, state_codes, latest["province"] == state_codes["state"])
    return joined.select(state_codes["code"].alias("state"), latest["confirmed"].alias("value"))


def province_daily_growth(reports: DataFrame) -> DataFrame:
    """(province, day, confirmed, previous_day, previous_confirmed, change) per reported UTC day.

    A day's count is that of the province's newest report of the day that carries a count;
    reports without a count or with an unreadable time say nothing about growth and are
    skipped. ``previous_day`` is the province's previous reported day (gaps stay visible) and
    ``change`` the difference of the two counts, NULL on a province's first day. The
    per-day pick combines map-side, so the window only sorts one row per province and day.
    """
    at = iso_utc_time("date")
    keyed = reports.where(F.col("confirmed").isNotNull() & at.isNotNull()).select(
        "province",
        utc_day(at).alias("day"),
        F.struct(at.alias("at"), "report_id", "confirmed").alias("r"),
    )
    daily = keyed.groupBy("province", "day").agg(F.max("r").alias("r"))
    w = Window.partitionBy("province").orderBy("day")
    out = daily.select("province", "day", F.col("r.confirmed").alias("confirmed"))
    out = out.withColumns(
        {
            "previous_day": F.lag("day").over(w),
            "previous_confirmed": F.lag("confirmed").over(w),
        }
    )
    return out.withColumn("change", F.col("confirmed") - F.col("previous_confirmed"))


# ---- dashboard and comparison with posts ------------------------------------------------

def case_dashboard(payloads: DataFrame, points: DataFrame, reports: DataFrame, country_codes: DataFrame, state_codes: DataFrame) -> DataFrame:
    """(chart, label, value): every point of the dashboard's five charts in one table.

    ``totals`` holds the three world totals of the newest payload (NULL where missing), ``world`` and
    ``states`` the two maps by code, ``cases`` and ``recovered`` the sums per date text.
    """
    fields = ("total_confirmed", "new_confirmed", "total_deaths")
    newest = payloads.agg(F.max_by("global", F.struct("fetched_at", "payload_id")).alias("world"))
    stack = lambda pairs: F.expr(f"stack({len(pairs)}, {', '.join(f'{name}, {value}' for name, value in pairs)}) as (label, value)")
    totals = newest.select(F.lit("totals").alias("chart"), stack([(f"'{f}'", f"world.{f}") for f in fields]))
    world = world_case_map(payloads, country_codes).select(F.lit("world").alias("chart"), F.col("country").alias("label"), "value")
    states = state_case_map(reports, state_codes).select(F.lit("states").alias("chart"), F.col("state").alias("label"), "value")
    daily = cases_vs_recovered(points).select("date", F.expr("stack(2, 'cases', cases, 'recovered', recovered) as (chart, value)"))
    return totals.unionAll(world).unionAll(states).unionAll(daily.select("chart", F.col("date").alias("label"), "value"))


# Month, day and two-digit year, as in '4/5/20'.
SHORT_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def cases_by_day(points: DataFrame) -> DataFrame:
    """(day, cases) per calendar day of this century; date texts of one day are added, others and NULL sums left out."""
    month, day, year = (F.regexp_extract("date", SHORT_DATE_PATTERN, i) for i in (1, 2, 3))
    iso = F.concat(F.lit("20"), year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"))
    dated = cases_by_date(points).where(F.col("date").rlike(SHORT_DATE_PATTERN)).select(iso.try_cast("date").alias("day"), "cases")
    return dated.where("day is not null").groupBy("day").agg(F.sum("cases").alias("cases")).where("cases is not null")


LONGEST_LAG = 14


def lagged_correlation(cases: DataFrame, posts: DataFrame, longest: int = LONGEST_LAG) -> DataFrame:
    """(lag, days, posts_corr, mood_corr): how each day's cases go with the posts of the day ``lag`` days later.

    ``cases`` has ``day`` and ``cases``; ``posts`` has ``day``, ``posts`` and ``mood``, a row per day with posts.
    One row per lag from 0 on; a correlation is NULL with fewer than two days or when either side is constant.
    """
    lags = cases.sparkSession.range(longest + 1).select(F.col("id").cast("int").alias("lag"))
    shifted = cases.select("cases", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(longest)), lambda n: F.date_add("day", n))).alias("lag", "day"))
    pairs = shifted.join(posts, "day")
    varies = lambda c: F.min(c) < F.max(c)
    # not F.corr, which raises for a constant side
    corr = lambda c: F.try_divide(F.covar_pop("cases", c), F.stddev_pop("cases") * F.stddev_pop(c))
    bounded = lambda c: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr(c)))
    found = pairs.groupBy("lag").agg(
        F.count(F.lit(1)).alias("days"), *[F.when(varies("cases") & varies(c), bounded(c)).alias(f"{c}_corr") for c in ("posts", "mood")])
    return lags.join(found, "lag", "left").na.fill(0, ["days"])


# ---- what the maps leave out ------------------------------------------------------------

def name_gaps(reported: DataFrame, coded: DataFrame) -> DataFrame:
    """(place, missing, value, lookalike) of names that only one side has.

    ``reported`` has ``place`` and ``value``, ``coded`` has ``place``. ``missing`` names the side without the
    place, ``value`` is its highest reported count, and ``lookalike`` the smallest name of the other side that
    differs only in outer spaces and the case of ASCII letters.
    """
    counts = reported.groupBy("place").agg(F.max("value").alias("value")).withColumn("reported", F.lit(True))
    names = coded.select("place").distinct().withColumn("coded", F.lit(True))
    both = counts.alias("r").join(names.alias("c"), F.col("r.place").eqNullSafe(F.col("c.place")), "full")
    sides = both.select(F.coalesce("r.place", "c.place").alias("place"), "value", "reported", "coded")
    missing = F.when(F.col("coded").isNull(), "code").when(F.col("reported").isNull(), "report")
    key = ascii_lower(F.btrim("place", F.lit(" ")))
    found = F.explode(F.array_compact(F.array(F.when(F.col("coded"), "code"), F.when(F.col("reported"), "report"))))
    alike = sides.select(key.alias("key"), found.alias("missing"), "place").groupBy("key", "missing").agg(F.min("place").alias("lookalike"))
    gaps = sides.withColumns({"missing": missing, "key": key}).where("missing is not null")
    return gaps.join(alike, ["key", "missing"], "left").select("place", "missing", "value", "lookalike")


def map_gaps(payloads: DataFrame, reports: DataFrame, country_codes: DataFrame, state_codes: DataFrame) -> DataFrame:
    """(chart, place, missing, value, lookalike): places that the world map or the state map can't show."""
    entries = year_entries(country_entries(newest_payload(payloads))).select(F.col("country").alias("place"), F.col("total_confirmed").alias("value"))
    provinces = latest_per_province(reports).select(F.col("province").alias("place"), F.col("confirmed").alias("value"))
    world = name_gaps(entries, country_codes.select(F.col("country").alias("place"))).select(F.lit("world").alias("chart"), "*")
    return world.unionAll(name_gaps(provinces, state_codes.select(F.col("state").alias("place"))).select(F.lit("states"), "*"))
