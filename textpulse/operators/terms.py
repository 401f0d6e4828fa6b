"""Cleaning saved capture texts and ranking their terms (word-cloud data).

Term counts are one ``groupBy(term).count()``: Spark combines counts map-side, so a word that
fills a third of the corpus still shuffles one row per map task. Top-k selection plans as
``TakeOrderedAndProject`` (each task keeps its own k best, then one merge), and per-group top-k
uses ``row_number`` under a rank limit, which Spark also applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions import text as tx
from textpulse.functions.casts import utc_day
from textpulse.functions.once import kept_value
from textpulse.functions.stopwords import ENGLISH_STOP_WORDS

WORD_CLOUD_SIZE = 150
KEYWORD_TERMS = 20

# Relative error of the distinct-author sketch (HLL with 2^16 registers: about 0.4%).
AUTHOR_SKETCH_LG_K = 16

# Items the frequent-terms sketch tracks; its count error is a small fraction of all terms.
TERM_SKETCH_ITEMS = 10000


def drop_retweets(df: DataFrame, text_col: str = "tweet", out_col: str = "result") -> DataFrame:
    """Remove links, then drop texts that start with the retweet marker (NULL texts stay)."""
    kept = kept_value(tx.strip_urls(text_col), lambda t: t.isNull() | ~tx.starts_with_marker(t))
    return df.select(*[c for c in df.columns if c != out_col], F.explode(kept).alias(out_col))


def clean_posts(df: DataFrame, text_col: str = "tweet", out_col: str = "cleaned") -> DataFrame:
    """Links removed, retweets dropped, letters and digits only, single inner spaces."""
    kept = drop_retweets(df, text_col, out_col)
    return kept.withColumn(out_col, tx.clean_for_terms(out_col))


def term_rows(cleaned: DataFrame, col: str = "cleaned", stop_words: Sequence[str] = ENGLISH_STOP_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per term occurrence: lower-case words that are not empty and not stop words."""
    exploded = cleaned.select(*keep, F.explode(tx.words(col)).alias("term"))
    return exploded.where(tx.is_term("term", stop_words))


def rank_terms(terms: DataFrame, k: int = WORD_CLOUD_SIZE) -> DataFrame:
    """(term, count, weight) of the k most frequent terms; ties to the smaller term.

    ``weight`` is count / the highest count, computed over the k kept rows only.
    """
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("term").asc()).limit(k)
    return top.withColumn("weight", F.col("count") / F.max("count").over(Window.partitionBy()))


def english_clean_statuses(statuses: DataFrame) -> DataFrame:
    """Each distinct English, non-spam status once, with its cleaned text.

    All rules are functions of a status's content, which redelivered copies share, so the
    filters and cleaning run first and only (id, cleaned) is de-duplicated.
    """
    english = statuses.where(F.col("lang") == "en")
    not_spam = kept_value(tx.decoded_text(tx.full_text()), lambda t: t.isNotNull() & ~tx.is_spam(t))
    kept = english.select("id", F.explode(not_spam).alias("tweet"))
    return clean_posts(kept).select("id", "cleaned").dropDuplicates(["id"])


def top_terms(statuses: DataFrame, k: int = WORD_CLOUD_SIZE) -> DataFrame:
    return rank_terms(term_rows(english_clean_statuses(statuses)), k)


def approx_top_terms(statuses: DataFrame, k: int = WORD_CLOUD_SIZE, max_items: int = TERM_SKETCH_ITEMS) -> DataFrame:
    """Approximate top-k terms with a mergeable frequent-items sketch: one pass, bounded memory.

    Each task summarises its terms in a sketch of ``max_items`` counters and the sketches merge
    in the partial aggregation, so memory does not grow with the vocabulary.
    """
    terms = term_rows(english_clean_statuses(statuses))
    sketch = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(max_items)})").alias("top"))
    return sketch.select(F.inline("top")).select(F.col("item").alias("term"), F.col("count").cast("bigint").alias("count"))


def capture_word_cloud(capture_log: DataFrame, k: int = WORD_CLOUD_SIZE) -> DataFrame:
    """Word-cloud terms of a saved capture file (every row counts, repeated rows included)."""
    return rank_terms(term_rows(clean_posts(capture_log.select("tweet"))), k)


def keyword_top_terms(captured: DataFrame, k: int = KEYWORD_TERMS) -> DataFrame:
    """(keyword, rank, term, count): the k most frequent cleaned terms per tracked keyword.

    ``captured`` holds capture records with a ``keywords`` array column.
    """
    cleaned = clean_posts(captured.select("keywords", "tweet"))
    per_kw = term_rows(cleaned.select(F.explode("keywords").alias("keyword"), "cleaned"), keep=("keyword",))
    counts = per_kw.groupBy("keyword", "term").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("keyword").orderBy(F.col("count").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("keyword", "rank", "term", "count")


def approx_distinct_authors(captured: DataFrame, lg_k: int = AUTHOR_SKETCH_LG_K) -> DataFrame:
    """(keyword, authors): distinct users per keyword, estimated with an HLL sketch.

    The sketch has a fixed size per keyword, so a keyword with a hot account costs no more
    memory than any other; small counts stay exact because the sketch keeps single coupons.
    """
    per_kw = captured.select(F.explode("keywords").alias("keyword"), "user").where(F.col("user").isNotNull())
    return per_kw.groupBy("keyword").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_k)).cast("bigint").alias("authors")
    )


# A hashtag: '#' and the longest run of letters, accents, digits and '_' of any script after it;
# '&#' starts a character code such as '&#62;'.
HASHTAG_PATTERN = r"(?<!&)#([\p{L}\p{M}\p{N}_]+)"
DAILY_HASHTAGS = 10


def daily_top_hashtags(captured: DataFrame, k: int = DAILY_HASHTAGS) -> DataFrame:
    """(day, rank, hashtag, posts): the k hashtags in most captured posts per UTC day.

    Tags are compared in ASCII lower case and counted once per post. Counts combine
    map-side per (day, tag), and the per-day ranking keeps k rows per task before its shuffle.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all("tweet", F.lit(HASHTAG_PATTERN), 1), tx.ascii_lower))
    per_post = captured.select(utc_day("date").alias("day"), F.explode(tags).alias("hashtag"))
    counts = per_post.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("hashtag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "hashtag", "posts")


TRENDING_TERMS = 20


def trending_terms(captured: DataFrame, k: int = TRENDING_TERMS) -> DataFrame:
    """(week, rank, term, posts, previous_posts, rise): the k terms whose share of posts rose most since the week before.

    ``captured`` holds one record per post. Weeks start on Monday (UTC); a term counts once per post, and a
    share is taken of all posts of the week, those without terms included. Weeks after one without posts
    have no rows. Both weeks' totals are the same for all terms of a week, so the shares' difference times
    both totals is a whole number and ranks terms without rounding.
    """
    day = utc_day("date")
    dated = captured.select(F.date_sub(day, F.weekday(day)).alias("week"), "tweet")
    totals = dated.groupBy("week").agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("total"))
    before = totals.select(F.date_add("week", 7).alias("week"), F.col("total").alias("previous_total"))
    terms = clean_posts(dated).select("week", F.explode(F.array_distinct(tx.words("cleaned"))).alias("term")).where(tx.is_term("term"))
    counts = terms.groupBy("week", "term").agg(F.count(F.lit(1)).alias("posts"))
    earlier = counts.select(F.date_add("week", 7).alias("week"), "term", F.col("posts").alias("previous_posts"))
    both = counts.join(earlier, ["week", "term"], "left").join(totals.join(before, "week"), "week").na.fill(0, ["previous_posts"])
    grown = F.col("posts") * F.col("previous_total") - F.col("previous_posts") * F.col("total")
    rising = both.withColumn("grown", grown).where("grown > 0")
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("grown"), "term"))
    rise = F.col("grown").cast("double") / F.col("total").cast("double") / F.col("previous_total").cast("double")
    return rising.withColumn("rank", rank).where(F.col("rank") <= k).select("week", "rank", "term", "posts", "previous_posts", rise.alias("rise"))


def sentiment_word_clouds(scored: DataFrame, k: int = WORD_CLOUD_SIZE) -> DataFrame:
    """(sentiment, term, count, weight, total): the k most frequent terms of negative and of positive posts.

    ``scored`` has ``tweet`` and ``prediction`` (0.0 negative, 1.0 positive); repeated rows count each.
    ``weight`` is relative to the cloud's most frequent term, and ``total`` counts the term in all posts.
    One aggregation counts a term for both clouds.
    """
    terms = term_rows(clean_posts(scored.select("prediction", "tweet")), keep=("prediction",))
    counts = terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("prediction") == 0.0).alias("negative"), F.count_if(F.col("prediction") == 1.0).alias("positive"))
    long = counts.select("term", "total", F.expr("stack(2, 'negative', negative, 'positive', positive) as (sentiment, count)")).where("count > 0")
    cloud = Window.partitionBy("sentiment")
    top = long.withColumn("place", F.row_number().over(cloud.orderBy(F.desc("count"), "term"))).where(F.col("place") <= k)
    return top.select("sentiment", "term", "count", (F.col("count") / F.max("count").over(cloud)).alias("weight"), "total")


SUGGESTED_KEYWORDS = 50


def keyword_suggestions(posts: DataFrame, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS, k: int = SUGGESTED_KEYWORDS) -> DataFrame:
    """(rank, term, on_topic, missed, score): terms typical of posts with a keyword that other posts have too.

    ``posts`` has ``tweet``, one row per post. ``on_topic`` and ``missed`` count the posts with the term that a
    keyword matches and those that none matches. ``score`` is the log-likelihood ratio of the two by two table
    of term and topic; only terms that are more frequent on the topic and occur off it are ranked.
    """
    marked = clean_posts(posts.select("tweet", tx.any_keyword("tweet", keywords).alias("topic")))
    all_on, everything = (int(x or 0) for x in marked.agg(F.count_if("topic"), F.count(F.lit(1))).first())
    each = marked.select("topic", F.explode(F.array_distinct(tx.words("cleaned"))).alias("term")).where(tx.is_term("term"))
    counts = each.groupBy("term").agg(F.count_if("topic").alias("on_topic"), F.count_if(~F.col("topic")).alias("missed"))
    on, off = F.col("on_topic"), F.col("missed")
    exact = lambda c: c.cast("decimal(19,0)")
    typical = counts.where((off > 0) & (exact(on) * everything > exact(on + off) * all_on))

    def cell(seen: Column, row: Column, column: int) -> Column:
        return F.when(seen > 0, seen * F.log(seen * F.lit(float(everything)) / (row * F.lit(float(column))))).otherwise(0.0)

    present, absent = on + off, F.lit(everything) - on - off
    score = 2 * (cell(on, present, all_on) + cell(off, present, everything - all_on)
                 + cell(F.lit(all_on) - on, absent, all_on) + cell(F.lit(everything - all_on) - off, absent, everything - all_on))
    best = typical.withColumn("score", score).orderBy(F.desc("score"), "term").limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), "term")).alias("rank"), "term", "on_topic", "missed", "score")
