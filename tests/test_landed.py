"""Readers of landed files: exact round trips from the tables, and small hand-made files."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conftest import as_bag, data_dir
from textpulse.sources import landed
from textpulse.sources.capture_file import CSV_WRITE_OPTIONS
from textpulse.sources.schemas import TRAINING_POST
from textpulse.sources.tables import read_table
from textpulse.workspace import new_run_dir

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


def summary_response_json(payloads: DataFrame) -> DataFrame:
    """``summary_payloads`` rows as response JSON text (column ``value``), the inverse of the reader."""
    def country(c: Column) -> Column:
        return F.struct(
            c["country"].alias("Country"),
            c["country_code"].alias("CountryCode"),
            c["total_confirmed"].alias("TotalConfirmed"),
            c["new_confirmed"].alias("NewConfirmed"),
            c["date"].alias("Date"),
        )

    g = F.col("global")
    response = F.struct(
        F.date_format(F.col("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("Date"),
        F.when(
            g.isNotNull(),
            F.struct(
                g["total_confirmed"].alias("TotalConfirmed"),
                g["new_confirmed"].alias("NewConfirmed"),
                g["total_deaths"].alias("TotalDeaths"),
            ),
        ).alias("Global"),
        F.transform("countries", country).alias("Countries"),
    )
    return payloads.select(F.to_json(response, {"ignoreNullFields": "false"}).alias("value"))


def write_labelled_csv(posts: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write ``training_posts`` rows as the six-column file without a header."""
    posts.select(*[f.name for f in TRAINING_POST.fields]).write.mode(mode).options(
        **{**CSV_WRITE_OPTIONS, "header": "false"}
    ).csv(folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_summary_responses_round_trip(spark, folder):
    table = read_table(spark, data_dir(folder), "summary_payloads")
    landing = f"{new_run_dir(spark, 'test_summary')}/landing"
    summary_response_json(table).write.text(landing)
    back = landed.read_summary_responses(spark, landing)
    assert as_bag(back.drop("payload_id").collect()) == as_bag(table.drop("payload_id").collect())
    assert back.select("payload_id").distinct().count() == table.count()


def test_summary_response_one_per_file(spark, tmp_path):
    # A pretty-printed response made up for the test; the second country has no code.
    response = {
        "Date": "2020-04-05T10:00:00Z",
        "Global": {"TotalConfirmed": 1200, "NewConfirmed": 50, "TotalDeaths": 30, "Extra": 1},
        "Countries": [
            {"Country": "Alpha", "CountryCode": "AL", "TotalConfirmed": 700, "NewConfirmed": 20, "Date": "2020-04-05T09:00:00Z"},
            {"Country": "Beta ", "TotalConfirmed": None, "NewConfirmed": 30, "Date": None},
        ],
    }
    (tmp_path / "r1.json").write_text(json.dumps(response, indent=2))
    rows = landed.read_summary_responses(spark, str(tmp_path), multi_line=True).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["fetched_at"].isoformat().startswith("2020-04-05T10:00")
    assert tuple(r["global"]) == (1200, 50, 30)
    assert [tuple(c) for c in r["countries"]] == [
        ("Alpha", "AL", 700, 20, "2020-04-05T09:00:00Z"),
        ("Beta ", None, None, 30, None),
    ]


@pytest.mark.parametrize("folder", FOLDERS)
def test_labelled_csv_round_trip(spark, folder):
    table = read_table(spark, data_dir(folder), "training_posts")
    out = f"{new_run_dir(spark, 'test_labelled')}/training"
    write_labelled_csv(table, out)
    back = landed.read_labelled_csv(spark, out)
    assert as_bag(back.collect()) == as_bag(table.collect())
    assert back.where(F.col("text") == "").count() == table.where(F.col("text") == "").count()


def test_labelled_csv_in_the_quoted_six_column_form(spark, tmp_path):
    # Lines made up for the test, in the fully quoted form of the public labelled file.
    lines = [
        '"0","1467810369","Mon Apr 06 22:19:45 PDT 2009","NO_QUERY","someone","is upset, can\'t sleep"',
        '"4","1467810672","Mon Apr 06 22:19:49 PDT 2009","NO_QUERY","other","says ""hi""\nthen leaves"',
        '"4","1467810917","Mon Apr 06 22:19:53 PDT 2009","NO_QUERY","third",""',
    ]
    (tmp_path / "training.csv").write_text("\n".join(lines) + "\n")
    rows = sorted(tuple(r) for r in landed.read_labelled_csv(spark, str(tmp_path)).collect())
    assert rows == [
        (0, 1467810369, "Mon Apr 06 22:19:45 PDT 2009", "NO_QUERY", "someone", "is upset, can't sleep"),
        (4, 1467810672, "Mon Apr 06 22:19:49 PDT 2009", "NO_QUERY", "other", 'says "hi"\nthen leaves'),
        (4, 1467810917, "Mon Apr 06 22:19:53 PDT 2009", "NO_QUERY", "third", ""),
    ]


@pytest.mark.parametrize("kind", ["country", "state"])
def test_code_csv_round_trip(spark, kind):
    table = read_table(spark, data_dir("sf0.01"), f"{kind}_codes")
    out = f"{new_run_dir(spark, 'test_codes')}/{kind}"
    header = {"country": ["Country", "Code"], "state": ["State", "Code"]}[kind]
    table.toDF(*header).write.option("header", True).csv(out)
    back = landed.read_code_csv(spark, out, kind)
    assert back.columns == table.columns
    assert as_bag(back.collect()) == as_bag(table.collect())


def test_timeline_response(spark, tmp_path):
    # A response made up for the test; the last entry repeats the first.
    first = {"countrycode": "AL", "date": "4/5/20", "cases": "12", "deaths": "1", "recovered": "3", "other": 5}
    entries = [first, {"countrycode": "BE", "area": "North", "date": "4/5/20", "cases": "n/a"}, first]
    (tmp_path / "timeline.json").write_text(json.dumps({"data": entries}, indent=1))
    rows = landed.read_timeline_responses(spark, str(tmp_path)).collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("AL", None, "4/5/20", "12", "1", "3"), ("BE", "North", "4/5/20", "n/a", None, None), ("AL", None, "4/5/20", "12", "1", "3")]
    assert rows[0]["point_id"] == rows[2]["point_id"] != rows[1]["point_id"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_province_reports_round_trip(spark, folder, tmp_path):
    table = read_table(spark, data_dir(folder), "province_reports").drop("report_id")
    records = [{k.capitalize(): v for k, v in r.asDict().items()} for r in table.collect()]
    (tmp_path / "live.json").write_text(json.dumps(records))
    back = landed.read_province_reports(spark, str(tmp_path))
    assert as_bag(back.drop("report_id").collect()) == as_bag(table.collect())
