"""How much of the posts' wording a sentiment model knows from its training rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.casts import utc_day
from textpulse.models import features as fx
from textpulse.models.search import score


def known_tokens(train: DataFrame, min_rows: int = fx.MIN_DOC_FREQ) -> DataFrame:
    """(token): tokens in at least ``min_rows`` rows of ``train``; the model gives rarer ones no weight."""
    return _token_rows(train.select("text"), min_rows).select("token")


def _token_rows(train: DataFrame, min_rows: int, *more: Column) -> DataFrame:
    tokens = fx.tokenizer().transform(train).select("*", F.explode(F.array_distinct("words")).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("rows"), *more).where(F.col("rows") >= min_rows)


def word_effects(model: PipelineModel, train: DataFrame, min_rows: int = fx.MIN_DOC_FREQ) -> DataFrame:
    """(word, train_rows, positive_rows, probability) of each word the model has learned.

    ``probability`` is that of a positive post for a text of this word alone.
    """
    words = _token_rows(train.select("text", "label"), min_rows, F.count_if(F.col("label") == 1.0).alias("positive_rows")).where("token <> ''")
    scored = score(model, words.select("rows", "positive_rows", F.col("token").alias("text")))
    return scored.select(F.col("text").alias("word"), F.col("rows").alias("train_rows"), "positive_rows", F.col("probability_1").alias("probability"))


def vocabulary_coverage(posts: DataFrame, known: DataFrame) -> DataFrame:
    """(day, posts, tokens, known_tokens, blind_posts) per UTC day of the posts' ``date``.

    ``posts`` has ``tweet_id`` (one row each), ``date`` and ``tweet``. A blind post has no known token; posts
    without tokens are blind too. Tokens are counted per post before they meet the vocabulary, which
    may be too large to broadcast; a hot word's partition is then split by adaptive execution.
    """
    rows = fx.tokenizer().transform(posts.select("tweet_id", utc_day("date").alias("day"), F.col("tweet").alias("text")))
    tokens = rows.select("tweet_id", "day", F.explode_outer(F.filter("words", lambda w: w != "")).alias("token"))
    counted = tokens.groupBy("tweet_id", "day", "token").agg(F.count("token").alias("n"))
    met = counted.join(known.withColumn("known", F.lit(True)), "token", "left")
    per_post = met.groupBy("tweet_id", "day").agg(F.sum("n").alias("tokens"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known_tokens"))
    return per_post.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("tokens").alias("tokens"), F.sum("known_tokens").alias("known_tokens"), F.count_if(F.col("known_tokens") == 0).alias("blind_posts"))
