"""Run one job over a data folder and write its result as a Parquet table.

    spark-submit --py-files textpulse.zip textpulse/run.py top_terms hdfs:///data hdfs:///reports/top_terms

(or ``python -m textpulse.run ...`` where PySpark is installed). The job name is any public
``job(spark, data_dir)`` function of ``textpulse.plans``; the session comes from the
submitting environment, so cluster settings such as ``spark.checkpoint.dir`` and shuffle
partitions are taken from there. ``--list`` prints the job names. Some jobs take options: stream
jobs resume in ``--run-dir``, scoring jobs load the model at ``--model-path``, the feed jobs read
the text files in ``--feed-dir``, and ``--keyword`` (repeatable) names the terms to track.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textpulse.plans import capture_jobs, case_jobs, sentiment_jobs, stream_jobs

PLAN_MODULES = (capture_jobs, case_jobs, sentiment_jobs, stream_jobs)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The public job function called ``name`` in one of the plan modules."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and _is_job(fn, module):
            return fn
    raise KeyError(f"no job named {name!r}; use --list")


def _is_job(fn, module) -> bool:
    if getattr(fn, "__module__", None) != module.__name__ or not inspect.isfunction(fn):
        return False
    sig = inspect.signature(fn)
    if sig.return_annotation not in ("DataFrame", DataFrame):
        return False
    params = list(sig.parameters.values())
    return len(params) >= 2 and params[0].name == "spark" and params[1].name == "data_dir" and all(
        p.default is not inspect.Parameter.empty for p in params[2:]
    )


def job_names() -> list[str]:
    return sorted(
        name
        for module in PLAN_MODULES
        for name, fn in vars(module).items()
        if not name.startswith("_") and callable(fn) and _is_job(fn, module)
    )


def job_options(job: str, given: dict) -> dict:
    """The options that were given; one that the job doesn't take is refused."""
    chosen = {name: value for name, value in given.items() if value is not None}
    unknown = sorted(set(chosen) - set(inspect.signature(find_job(job)).parameters))
    if unknown:
        raise ValueError(f"{job} takes no {', '.join(unknown)}")
    return chosen


def run(spark: SparkSession, job: str, data_dir: str, out: str, mode: str = "errorifexists", **options) -> None:
    """Run ``job`` with its ``options`` over ``data_dir`` and write its rows to ``out`` (Parquet)."""
    find_job(job)(spark, data_dir, **job_options(job, options)).write.mode(mode).parquet(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="textpulse.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append", "ignore"])
    parser.add_argument("--run-dir", help="folder in which the job keeps its output and progress")
    parser.add_argument("--model-path", help="saved sentiment model to score with")
    parser.add_argument("--feed-dir", help="folder of landed feed files, one JSON text per line")
    parser.add_argument("--keyword", action="append", dest="keywords", help="term to track; repeat for more")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.out):
        parser.error("job, data_dir and out are required")
    options = {name: getattr(args, name) for name in ("run_dir", "model_path", "feed_dir", "keywords")}
    try:
        options = job_options(args.job, options)
    except (KeyError, ValueError) as problem:
        parser.error(str(problem.args[0]))
    spark = SparkSession.builder.appName(f"textpulse-{args.job}").getOrCreate()
    run(spark, args.job, args.data_dir, args.out, args.mode, **options)
    return 0


if __name__ == "__main__":
    sys.exit(main())
