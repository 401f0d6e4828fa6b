"""A daily sentiment table that later runs continue.

Each run leaves two parts under its number: ``posts``, the ids it took up with their predictions, and
``days``, the new figures of the days they belong to. A day's valid figures are those of its last run.
Nothing already scored is read as text again, and other days are not written again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.casts import utc_day
from textpulse.models.search import score

POSTS = "tweet_id BIGINT, day DATE, prediction DOUBLE"
DAYS = "day DATE, posts BIGINT, positive BIGINT, first_run INT, last_run INT, late_posts BIGINT"


def read_days(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The table's rows, one per day, after all runs or those numbered below ``before``."""
    rows = spark.read.parquet(f"{folder}/days")
    rows = rows.where(F.col("run") < before) if before is not None else rows
    columns = [c.split()[0] for c in DAYS.split(", ")]
    newest = rows.groupBy("day").agg(F.max(F.struct("run", *columns[1:])).alias("d"))
    return newest.select("day", *[f"d.{c}" for c in columns[1:]])


def add_posts(posts: DataFrame, model: PipelineModel, folder: str, run: int) -> None:
    """Score the ``posts`` (tweet_id, date, tweet) that no run before ``run`` took up, and restate their days.

    Runs are numbered from 1. A run that is repeated replaces what it wrote itself, with the same result.
    """
    spark = posts.sparkSession
    for name, schema in (("posts", POSTS), ("days", DAYS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{name}/run=0")
    taken = spark.read.parquet(f"{folder}/posts").where(F.col("run") < run).select("tweet_id")
    new = posts.select("tweet_id", utc_day("date").alias("day"), F.col("tweet").alias("text")).join(taken, "tweet_id", "left_anti")
    score(model, new).select("tweet_id", "day", "prediction").write.mode("overwrite").parquet(f"{folder}/posts/run={run}")
    added = spark.read.schema(POSTS).parquet(f"{folder}/posts/run={run}").groupBy("day").agg(
        F.count(F.lit(1)).alias("more"), F.count_if(F.col("prediction") == 1.0).alias("more_positive"))
    days = added.join(read_days(spark, folder, run), "day", "left").select(
        "day",
        (F.coalesce("posts", F.lit(0)) + F.col("more")).alias("posts"),
        (F.coalesce("positive", F.lit(0)) + F.col("more_positive")).alias("positive"),
        F.coalesce("first_run", F.lit(run)).alias("first_run"),
        F.lit(run).alias("last_run"),
        F.when(F.col("first_run").isNull(), 0).otherwise(F.col("late_posts") + F.col("more")).cast("long").alias("late_posts"),
    )
    days.write.mode("overwrite").parquet(f"{folder}/days/run={run}")
