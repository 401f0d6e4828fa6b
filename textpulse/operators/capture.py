"""Capture of keyword posts from a status feed, in batch or streaming form.

``annotate`` adds the derived columns every capture rule needs, as one projection, for the
accounting jobs; ``accepted_records`` keeps accepted statuses and shapes the seven-field
capture record, and ``capture_records`` keeps one record per status id.
Redelivered copies of a status share their content, so every rule gives the same answer for
each copy: filters run before de-duplication, and only the small projected rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions import text as tx
from textpulse.functions.casts import utc_day
from textpulse.functions.once import kept_value

ENGLISH = "en"

# Funnel stages, in the order a status is tested.
FUNNEL_STAGES = ("redelivery", "not_english", "no_text", "no_keyword", "spam", "accepted")


def annotate(statuses: DataFrame, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """Add ``tweet`` (decoded full text), ``keywords`` (array), ``matched_keywords``, ``spam``,
    ``stage`` (first rule failed, or 'accepted') and ``accepted``."""
    decoded = tx.decoded_text(tx.full_text())
    df = statuses.withColumn("tweet", decoded)
    df = df.withColumn("keywords", tx.matched_keyword_array("tweet", keywords))
    stage = (
        F.when(F.coalesce(F.col("lang") == ENGLISH, F.lit(False)) == F.lit(False), F.lit("not_english"))
        .when(F.col("tweet").isNull(), F.lit("no_text"))
        .when(F.size("keywords") == 0, F.lit("no_keyword"))
        .when(tx.is_spam("tweet"), F.lit("spam"))
        .otherwise(F.lit("accepted"))
    )
    return df.withColumns(
        {
            "matched_keywords": tx.join_keywords("keywords"),
            "stage": stage,
        }
    ).withColumn("accepted", F.col("stage") == F.lit("accepted"))


def to_capture_record(annotated: DataFrame, link_prefix: str = tx.LINK_PREFIX, keep: Sequence[str] = ()) -> DataFrame:
    """The seven capture fields (plus any ``keep`` columns)."""
    return annotated.select(
        F.col("tweet"),
        F.col("matched_keywords"),
        F.col("created_at").alias("date"),
        F.col("author.screen_name").alias("user"),
        F.col("source"),
        F.col("id").alias("tweet_id"),
        tx.permalink("id", link_prefix).alias("tweet_url"),
        *[F.col(k) for k in keep],
    )


def capture_records(
    statuses: DataFrame,
    keywords: Sequence[str] = tx.DEFAULT_KEYWORDS,
    link_prefix: str = tx.LINK_PREFIX,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Accepted statuses as capture records, one per distinct status id.

    Works on a streaming DataFrame too, where the de-duplication keeps every seen id in
    state, so a redelivery is dropped however late it arrives.
    """
    return accepted_records(statuses, keywords, link_prefix, keep).dropDuplicates(["tweet_id"])


def first_captured(
    statuses: DataFrame,
    keywords: Sequence[str] = tx.DEFAULT_KEYWORDS,
    link_prefix: str = tx.LINK_PREFIX,
    keep: Sequence[str] = (),
    received: str = "received_at",
) -> DataFrame:
    """Capture records, one per status id: of its accepted copies, the one that was received first.

    For jobs whose result must not depend on which copy is kept. ``received`` names the column
    that orders the copies. Rules run first, so only accepted posts are shuffled; the minimum
    combines map-side.
    """
    records = accepted_records(statuses, keywords, link_prefix, [*keep, *({received} - set(keep))])
    return _first_per_id(records, received).select(*[c for c in records.columns if c != received or c in keep])


def _first_per_id(records: DataFrame, received: str, **more: Column) -> DataFrame:
    """The first row per ``tweet_id`` by ``received``, with further aggregates over all its rows."""
    first = F.min(F.struct(received, *[c for c in records.columns if c not in (received, "tweet_id")])).alias("first")
    return records.groupBy("tweet_id").agg(first, *[c.alias(name) for name, c in more.items()]).select("tweet_id", "first.*", *more)


def missed_by(statuses: DataFrame, keywords: Sequence[str], added: Sequence[str], link_prefix: str = tx.LINK_PREFIX) -> DataFrame:
    """Records of the ids that a capture with ``keywords`` and then ``added`` accepts and one with ``keywords`` alone doesn't.

    An id counts as accepted if any of its copies is. ``matched_keywords`` comes from the longer list.
    """
    records = accepted_records(statuses, [*keywords, *added], link_prefix, keep=("received_at",))
    known = F.max(tx.any_keyword("tweet", keywords))
    columns = [c for c in records.columns if c != "received_at"]
    return _first_per_id(records, "received_at", known=known).where(~F.col("known")).select(columns)


def accepted_records(
    statuses: DataFrame,
    keywords: Sequence[str] = tx.DEFAULT_KEYWORDS,
    link_prefix: str = tx.LINK_PREFIX,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Capture records of every accepted status row, copies included (no de-duplication).

    The language test is a plain filter, so it reaches the Parquet scan; the text rules run
    on the decoded text computed once per status (see ``functions.once``).
    """
    english = statuses.where(F.col("lang") == ENGLISH)
    accepted_text = kept_value(
        tx.decoded_text(tx.full_text()),
        lambda t: t.isNotNull() & tx.any_keyword(t, keywords) & ~tx.is_spam(t),
    )
    accepted = english.select("*", F.explode(accepted_text).alias("tweet"))
    accepted = accepted.withColumn("keywords", tx.matched_keyword_array("tweet", keywords))
    accepted = accepted.withColumn("matched_keywords", tx.join_keywords("keywords"))
    return to_capture_record(accepted, link_prefix, keep)


def subscribe(statuses: DataFrame, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS, languages: Sequence[str] = (ENGLISH,)) -> DataFrame:
    """Statuses in one of ``languages`` whose full text mentions a keyword (ASCII case ignored)."""
    return statuses.where(F.col("lang").isin(list(languages)) & tx.any_keyword(tx.full_text(), keywords))


def spam_filtered(statuses: DataFrame) -> DataFrame:
    """(id, tweet) of statuses whose decoded text is present and not spam."""
    kept = kept_value(tx.decoded_text(tx.full_text()), lambda t: t.isNotNull() & ~tx.is_spam(t))
    return statuses.select("id", F.explode(kept).alias("tweet"))


def dedupe_statuses(statuses: DataFrame) -> DataFrame:
    """One row per status id: the copy received first.

    Copies with equal (id, received_at) are identical, so taking the minimum of the struct
    (received_at first) is a unique choice; the aggregate combines map-side, so even an id
    repeated across a third of the table shuffles only one row per map task.
    """
    rest = [c for c in statuses.columns if c not in ("id", "received_at")]
    first = F.min(F.struct(F.col("received_at"), *[F.col(c) for c in rest])).alias("s")
    out = statuses.groupBy("id").agg(first)
    return out.select(*[F.col("id") if c == "id" else F.col(f"s.{c}").alias(c) for c in statuses.columns])


def capture_funnel(statuses: DataFrame, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """(stage, statuses): redeliveries, then each distinct id under the first rule it fails."""
    # Stages as their funnel position: an integer keeps the per-id aggregate a hash aggregate
    # (no sort of the whole feed). Copies share their content; should they ever differ, the
    # furthest stage any copy reached counts, so 'accepted' matches the capture, which keeps
    # an id when any copy passes.
    position = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STAGES]), F.col("stage")).cast("int")
    per_row = annotate(statuses, keywords).select("id", position.alias("stage"))
    per_id = per_row.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), F.max("stage").alias("stage"))
    totals = per_id.agg(
        F.sum(F.col("copies") - 1).alias("redelivery"),
        *[F.count_if(F.col("stage") == i + 1).alias(s) for i, s in enumerate(FUNNEL_STAGES) if i > 0],
    )
    stack = ", ".join(f"'{s}', `{s}`" for s in FUNNEL_STAGES)
    return totals.select(F.expr(f"stack({len(FUNNEL_STAGES)}, {stack}) as (stage, statuses)")).select(
        "stage", F.coalesce(F.col("statuses").cast("bigint"), F.lit(0).cast("bigint")).alias("statuses")
    )


def daily_capture_counts(statuses: DataFrame, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """(day, seen, captured): distinct ids created per UTC day and how many the capture kept."""
    per_row = annotate(statuses, keywords).select("id", utc_day("created_at").alias("day"), "accepted")
    per_id = per_row.groupBy("id").agg(F.min("day").alias("day"), F.max("accepted").alias("accepted"))
    return per_id.groupBy("day").agg(
        F.count(F.lit(1)).alias("seen"), F.count_if(F.col("accepted")).alias("captured")
    )


def captured_with_keywords(statuses: DataFrame, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """Capture records with the matched keywords as an array column ``keywords``."""
    return capture_records(statuses, keywords, keep=("keywords",))


def keyword_daily_counts(statuses: DataFrame, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """(keyword, day, posts): captured posts per keyword per UTC day."""
    cap = captured_with_keywords(statuses, keywords)
    return (
        cap.select(F.explode("keywords").alias("keyword"), utc_day("date").alias("day"))
        .groupBy("keyword", "day")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def capture_sources(statuses: DataFrame, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """(day, source, posts, authors, top_author_posts, top_author_share) of captured posts.

    Posts per client and UTC day, how many accounts posted through it, and how much of the
    day's volume the busiest account sent: a relay bot shows up as a share near one. Counting
    first per (day, source, user) and then per (day, source) keeps both shuffles small, since
    each combines map-side however many posts one account sends.
    """
    records = capture_records(statuses, keywords)
    per_user = records.groupBy(utc_day("date").alias("day"), "source", "user").agg(F.count(F.lit(1)).alias("n"))
    per_source = per_user.groupBy("day", "source").agg(
        F.sum("n").alias("posts"),
        F.count("user").alias("authors"),
        F.max("n").alias("top_author_posts"),
    )
    return per_source.withColumn("top_author_share", F.col("top_author_posts") / F.col("posts"))


# Seconds that the capture waits after a fault before it connects again.
RECONNECT_SECONDS = 1001


def capture_sessions(statuses: DataFrame, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS, wait: int = RECONNECT_SECONDS) -> DataFrame:
    """(started, ended, pause_seconds, arrivals, captured): stretches of arrivals less than ``wait`` seconds apart.

    ``captured`` counts the posts whose first received accepted copy arrived in the session. Arrivals are first
    summed per slot of ``wait`` seconds, within which no session can end, so the one window over all of
    time sorts a row for each slot instead of each arrival.
    """
    slot = lambda c: F.floor(F.unix_micros(c) / (wait * 1_000_000))
    arrivals = statuses.groupBy(slot("received_at").alias("slot")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("arrivals"))
    posts = first_captured(statuses, keywords, keep=("received_at",)).groupBy(slot("received_at").alias("slot")).agg(F.count(F.lit(1)).alias("captured"))
    in_time = Window.orderBy("slot")
    slots = arrivals.join(posts, "slot", "left").withColumn("pause", F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time)))
    begins = F.col("pause").isNull() | (F.col("pause") >= wait * 1_000_000)
    numbered = slots.withColumn("session", F.count_if(begins).over(in_time))
    return numbered.groupBy("session").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.floor(F.min_by("pause", "slot") / 1_000_000).alias("pause_seconds"),
        F.sum("arrivals").alias("arrivals"), F.coalesce(F.sum("captured"), F.lit(0)).alias("captured")).drop("session")


def first_unspammed(statuses: DataFrame) -> DataFrame:
    """(tweet_id, tweet) of English posts that aren't spam, with or without a keyword, in the first received such copy."""
    kept = kept_value(tx.decoded_text(tx.full_text()), lambda t: t.isNotNull() & ~tx.is_spam(t))
    rows = statuses.where(F.col("lang") == ENGLISH).select(F.col("id").alias("tweet_id"), "received_at", F.explode(kept).alias("tweet"))
    return _first_per_id(rows, "received_at").select("tweet_id", "tweet")
