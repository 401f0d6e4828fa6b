"""A lasting archive of captured posts that grows by merges and holds each post once.

The archive is a folder of Parquet files. A merge appends the posts whose permalink it doesn't
hold yet, so the first source that brings a post decides all its columns, and repeating a merge,
also one that was interrupted, adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.sources.schemas import CAPTURE_RECORD


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CAPTURE_RECORD).parquet(folder)


def merge_posts(posts: DataFrame, folder: str) -> None:
    """Append the capture records whose ``tweet_url`` the archive in ``folder`` lacks; creates the archive if need be.

    Of several records with one permalink, the smallest by all columns is kept; records without one are left
    out. Only one merge may run at a time.
    """
    spark = posts.sparkSession
    spark.createDataFrame([], CAPTURE_RECORD).write.mode("ignore").parquet(folder)
    rest = [f.name for f in CAPTURE_RECORD.fields if f.name != "tweet_url"]
    known = read_archive(spark, folder).select("tweet_url")
    new = posts.where("tweet_url is not null").join(known, "tweet_url", "left_anti").groupBy("tweet_url").agg(F.min(F.struct(*rest)).alias("post"))
    new.select(*[F.col(f.name) if f.name == "tweet_url" else F.col(f"post.{f.name}") for f in CAPTURE_RECORD.fields]).write.mode("append").parquet(folder)
