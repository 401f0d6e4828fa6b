"""The command-line runner finds jobs by name and writes their rows."""

from __future__ import annotations

import pytest

from conftest import as_bag, data_dir
from textpulse import run
from textpulse.plans import case_jobs
from textpulse.workspace import new_run_dir


def test_job_names_cover_the_plans():
    names = run.job_names()
    assert {"top_terms", "state_case_map", "sentiment_model_search", "stream_capture", "province_daily_growth"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_unknown_job_is_refused():
    with pytest.raises(KeyError):
        run.find_job("no_such_job")


def test_run_writes_the_job_rows(spark):
    out = f"{new_run_dir(spark, 'test_run')}/state_case_map"
    run.run(spark, "state_case_map", data_dir("sf0.001"), out)
    written = spark.read.parquet(out).collect()
    assert as_bag(written) == as_bag(case_jobs.state_case_map(spark, data_dir("sf0.001")).collect())


def test_main_lists_jobs_and_requires_arguments(capsys):
    assert run.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == run.job_names()
    with pytest.raises(SystemExit):
        run.main(["top_terms"])


def test_options_reach_only_jobs_that_take_them():
    assert run.job_options("stream_capture", {"run_dir": "/runs/a", "keywords": ["x"], "model_path": None}) == {"run_dir": "/runs/a", "keywords": ["x"]}
    with pytest.raises(ValueError):
        run.job_options("top_terms", {"model_path": "/models/a"})
    with pytest.raises(SystemExit):
        run.main(["top_terms", "in", "out", "--run-dir", "/runs/a"])
