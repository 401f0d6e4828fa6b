"""Findings in a labelled file that make its labels or the test score doubtful."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.models import features as fx


def check_labels(posts: DataFrame) -> DataFrame:
    """(finding, tweet_id, target, text), one row per row of the file and finding.

    - ``incomplete``: text or target is NULL; such a row has no other finding and causes none.
    - ``repeated``: equal in all columns to another row; one of each group of equal rows is left out.
    - ``contradicted``: a row with the same text has another target.
    - ``leaked``: a test row whose text a train row also has.

    Texts are the same if their tokens are. What is known of a text is aggregated before it is joined
    back, so a text that fills much of the file is never gathered in one place.
    """
    row = ["tweet_id", "target", "text"]
    whole = F.col("text").isNotNull() & F.col("target").isNotNull()
    found = lambda name, rows: rows.select(F.lit(name).alias("finding"), *row)
    complete = posts.where(whole)
    copies = complete.groupBy(posts.columns).agg(F.count(F.lit(1)).cast("int").alias("n")).where("n > 1")
    repeated = copies.select(*row, F.explode(F.sequence(F.lit(2), F.col("n"))))

    tokens = fx.tokenizer().transform(fx.with_split(complete.select(row)))
    # tokens hold no white space; their number tells no token from an empty one
    same = tokens.withColumn("same", F.concat_ws(" ", F.size("words").cast("string"), "words")).drop("words")
    known = same.groupBy("same").agg(F.min("target").alias("lowest"), F.max("target").alias("highest"), F.max(F.col("split") == "train").alias("trained"))
    doubtful = same.join(known.where("lowest <> highest or trained"), "same")
    return (
        found("incomplete", posts.where(~whole))
        .unionAll(found("repeated", repeated))
        .unionAll(found("contradicted", doubtful.where("lowest <> highest")))
        .unionAll(found("leaked", doubtful.where("trained and split = 'test'")))
    )
