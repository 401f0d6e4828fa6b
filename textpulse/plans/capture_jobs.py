"""Jobs of the capture workflow over the ``statuses`` and ``capture_log`` tables.

Each job is ``job(spark, data_dir) -> DataFrame`` and reads the tables it needs from
``data_dir``. The SQL constants beside some jobs state the same result in plain SQL over
tables registered under their own names; the test suite runs them with DuckDB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions import text as tx
from textpulse.functions.stopwords import sql_list
from textpulse.operators import capture as cap
from textpulse.operators import terms
from textpulse.sources.capture_file import typed_capture_log
from textpulse.sources.tables import read_table


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")


def _capture_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_log")


# ---- per-status text steps --------------------------------------------------------------

def full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _statuses(spark, data_dir).select("id", tx.full_text().alias("full_text"))


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _statuses(spark, data_dir).select("id", tx.decode_entities(tx.full_text()).alias("decoded"))


def scrub_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _statuses(spark, data_dir).select("id", tx.decoded_text(tx.full_text()).alias("scrubbed"))


def match_keywords(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    matched = tx.matched_keyword_array(tx.decoded_text(tx.full_text()), keywords)
    return _statuses(spark, data_dir).select("id", tx.join_keywords(matched).alias("matched_keywords"))


def post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _statuses(spark, data_dir).select(
        F.col("id").alias("tweet_id"),
        F.col("author.screen_name").alias("user"),
        F.col("created_at").alias("date"),
        "source",
        tx.permalink("id").alias("tweet_url"),
    )


def spam_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.spam_filtered(_statuses(spark, data_dir))


def status_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.dedupe_statuses(_statuses(spark, data_dir))


# ---- capture accounting -----------------------------------------------------------------

def capture_funnel(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    return cap.capture_funnel(_statuses(spark, data_dir), keywords)


def daily_capture_counts(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    return cap.daily_capture_counts(_statuses(spark, data_dir), keywords)


def keyword_daily_counts(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    return cap.keyword_daily_counts(_statuses(spark, data_dir), keywords)


def trending_terms(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """Per week, the 20 terms whose share of the captured posts rose most."""
    return terms.trending_terms(cap.first_captured(_statuses(spark, data_dir), keywords))


def capture_sessions(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """When the capture was up: each stretch of unbroken arrivals and the pause before it."""
    return cap.capture_sessions(_statuses(spark, data_dir), keywords)


def keyword_suggestions(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    """The 50 terms most typical of posts on the topic that the tracked keywords would find more posts with."""
    return terms.keyword_suggestions(cap.first_unspammed(_statuses(spark, data_dir)), keywords)


def capture_sources(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    return cap.capture_sources(_statuses(spark, data_dir), keywords)


def captured_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture records of the statuses table in batch (the stream job's output, computed directly)."""
    return cap.capture_records(_statuses(spark, data_dir))


# ---- terms ------------------------------------------------------------------------------

def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.top_terms(_statuses(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.approx_top_terms(_statuses(spark, data_dir))


def keyword_top_terms(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    return terms.keyword_top_terms(cap.captured_with_keywords(_statuses(spark, data_dir), keywords))


def daily_top_hashtags(spark: SparkSession, data_dir: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> DataFrame:
    return terms.daily_top_hashtags(cap.capture_records(_statuses(spark, data_dir), keywords))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.approx_distinct_authors(cap.captured_with_keywords(_statuses(spark, data_dir)))


# ---- saved capture file -----------------------------------------------------------------

def capture_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_capture_log(_capture_log(spark, data_dir))


def remove_pattern(spark: SparkSession, data_dir: str, pattern: str = tx.MENTION_PATTERN) -> DataFrame:
    return _capture_log(spark, data_dir).select("tweet_url", tx.remove_pattern("tweet", pattern).alias("result"))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _capture_log(spark, data_dir).select("tweet_url", tx.strip_urls("tweet").alias("result"))


def drop_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.drop_retweets(_capture_log(spark, data_dir).select("tweet_url", "tweet")).select("tweet_url", "result")


def strip_special_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _capture_log(spark, data_dir).select("tweet_url", tx.strip_special_chars("tweet").alias("result"))


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return _capture_log(spark, data_dir).select("tweet_url", tx.normalize_spaces("tweet").alias("result"))


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.clean_posts(_capture_log(spark, data_dir).select("tweet_url", "tweet")).select("tweet_url", "cleaned")


def capture_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.capture_word_cloud(_capture_log(spark, data_dir))


# ---- the same results in SQL ------------------------------------------------------------

_FULL = "coalesce(extended_tweet.full_text, text)"
_DECODE = (
    "replace(replace(replace(replace(replace({t}, '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&#39;', '''')"
)
_SCRUB = "replace(replace({t}, ';', ' '), '\\u', ' ')"


def _decoded(t: str = _FULL) -> str:
    return _SCRUB.format(t=_DECODE.format(t=t))


def _lower(t: str) -> str:
    return f"translate({t}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _keywords_sql(t: str, keywords: Sequence[str] = tx.DEFAULT_KEYWORDS) -> str:
    low = _lower(t)
    parts = [f"CASE WHEN strpos({low}, '{tx.ascii_lower_text(k)}') > 0 THEN '{k}' END" for k in keywords]
    return f"coalesce(concat_ws(', ', {', '.join(parts)}), '')"


def _spam_sql(t: str) -> str:
    return (
        f"(strpos({t}, 'RT') > 0 OR length({t}) - length(replace({t}, '@', '')) > 1 "
        f"OR length({t}) - length(replace({t}, '#', '')) > 2)"
    )


_URL_SQL = "regexp_replace({t}, 'https?://[A-Za-z0-9./]*', '', 'g')"
_SPECIAL_SQL = "regexp_replace({t}, '[^A-Za-z0-9]', ' ', 'g')"
_SPACES_SQL = "regexp_replace(regexp_replace({t}, ' +', ' ', 'g'), '^ | $', '', 'g')"

FULL_TEXT_SQL = f"SELECT id, {_FULL} AS full_text FROM statuses"
DECODE_ENTITIES_SQL = f"SELECT id, {_DECODE.format(t=_FULL)} AS decoded FROM statuses"
SCRUB_DELIMITERS_SQL = f"SELECT id, {_decoded()} AS scrubbed FROM statuses"
MATCH_KEYWORDS_SQL = f"SELECT id, {_keywords_sql(_decoded())} AS matched_keywords FROM statuses"
POST_FIELDS_SQL = (
    f"SELECT id AS tweet_id, author.screen_name AS \"user\", created_at AS date, source, "
    f"'{tx.LINK_PREFIX}' || CAST(id AS VARCHAR) AS tweet_url FROM statuses"
)
SPAM_FILTER_SQL = (
    f"SELECT id, tweet FROM (SELECT id, {_decoded()} AS tweet FROM statuses) "
    f"WHERE tweet IS NOT NULL AND NOT {_spam_sql('tweet')}"
)
STATUS_DEDUPE_SQL = (
    "SELECT id, text, extended_tweet, author, created_at, received_at, source, lang FROM ("
    "SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at) AS rn FROM statuses) WHERE rn = 1"
)

_ANNOTATED = (
    f"SELECT id, created_at, received_at, author.screen_name AS \"user\", source, lang, tweet, "
    f"{_keywords_sql('tweet')} AS matched_keywords, "
    f"CASE WHEN lang IS DISTINCT FROM 'en' THEN 'not_english' WHEN tweet IS NULL THEN 'no_text' "
    f"WHEN {_keywords_sql('tweet')} = '' THEN 'no_keyword' WHEN {_spam_sql('tweet')} THEN 'spam' "
    f"ELSE 'accepted' END AS stage "
    f"FROM (SELECT *, {_decoded()} AS tweet FROM statuses)"
)
_CAPTURED = (
    f"SELECT DISTINCT tweet, matched_keywords, created_at AS date, \"user\", source, id AS tweet_id, "
    f"'{tx.LINK_PREFIX}' || CAST(id AS VARCHAR) AS tweet_url FROM ({_ANNOTATED}) WHERE stage = 'accepted'"
)
CAPTURED_POSTS_SQL = _CAPTURED

CAPTURE_FUNNEL_SQL = (
    f"WITH a AS ({_ANNOTATED}), per_id AS (SELECT id, count(*) AS copies, min(stage) AS stage FROM a GROUP BY id), "
    "stages AS (SELECT * FROM (VALUES ('redelivery'), ('not_english'), ('no_text'), ('no_keyword'), ('spam'), ('accepted')) s(stage)) "
    "SELECT s.stage, CAST(CASE WHEN s.stage = 'redelivery' THEN (SELECT sum(copies - 1) FROM per_id) "
    "ELSE (SELECT count(*) FROM per_id p WHERE p.stage = s.stage) END AS BIGINT) AS statuses FROM stages s"
)

_UTC_DAY = "CAST(timezone('UTC', {t}) AS DATE)"

DAILY_CAPTURE_COUNTS_SQL = (
    f"WITH a AS ({_ANNOTATED}), per_id AS (SELECT id, min({_UTC_DAY.format(t='created_at')}) AS day, "
    "bool_or(stage = 'accepted') AS accepted FROM a GROUP BY id) "
    "SELECT day, count(*) AS seen, count(*) FILTER (WHERE accepted) AS captured FROM per_id GROUP BY day"
)

KEYWORD_DAILY_COUNTS_SQL = (
    f"WITH c AS ({_CAPTURED}), k AS (SELECT unnest(string_split(matched_keywords, ', ')) AS keyword, date FROM c) "
    f"SELECT keyword, {_UTC_DAY.format(t='date')} AS day, count(*) AS posts FROM k GROUP BY ALL"
)

CAPTURE_SOURCES_SQL = (
    f"WITH c AS ({_CAPTURED}), u AS (SELECT {_UTC_DAY.format(t='date')} AS day, source, \"user\", count(*) AS n "
    "FROM c GROUP BY ALL), s AS (SELECT day, source, sum(n) AS posts, count(\"user\") AS authors, "
    "max(n) AS top_author_posts FROM u GROUP BY day, source) "
    "SELECT day, source, CAST(posts AS BIGINT) AS posts, authors, top_author_posts, "
    "top_author_posts / posts AS top_author_share FROM s"
)

_CLEAN_FROM_LINK_FREE = _SPACES_SQL.format(t=_SPECIAL_SQL.format(t="link_free"))


def _terms_sql(cleaned_select: str) -> str:
    """SQL for term rows (term) of a query with a ``cleaned`` column."""
    return (
        f"SELECT term FROM (SELECT unnest(string_split({_lower('cleaned')}, ' ')) AS term FROM ({cleaned_select})) "
        f"WHERE term <> '' AND term NOT IN {sql_list()}"
    )


def _rank_sql(term_select: str, k: int = 150) -> str:
    return (
        f"WITH t AS ({term_select}), c AS (SELECT term, count(*) AS count FROM t GROUP BY term), "
        f"top AS (SELECT * FROM c ORDER BY count DESC, term ASC LIMIT {k}) "
        "SELECT term, count, count / max(count) OVER () AS weight FROM top"
    )


_ENGLISH_CLEAN = (
    f"SELECT DISTINCT id, {_CLEAN_FROM_LINK_FREE} AS cleaned FROM ("
    f"SELECT id, {_URL_SQL.format(t='tweet')} AS link_free FROM ("
    f"SELECT id, {_decoded()} AS tweet FROM statuses WHERE lang = 'en') "
    f"WHERE tweet IS NOT NULL AND NOT {_spam_sql('tweet')}) WHERE NOT starts_with(link_free, 'RT')"
)
TOP_TERMS_SQL = _rank_sql(_terms_sql(_ENGLISH_CLEAN))

_LOG_LINK_FREE = f"SELECT tweet_url, tweet, {_URL_SQL.format(t='tweet')} AS link_free FROM capture_log"
REMOVE_PATTERN_SQL = "SELECT tweet_url, regexp_replace(tweet, '@[A-Za-z0-9_]+', '', 'g') AS result FROM capture_log"
STRIP_URLS_SQL = f"SELECT tweet_url, {_URL_SQL.format(t='tweet')} AS result FROM capture_log"
DROP_RETWEETS_SQL = (
    f"SELECT tweet_url, link_free AS result FROM ({_LOG_LINK_FREE}) "
    "WHERE link_free IS NULL OR NOT starts_with(link_free, 'RT')"
)
STRIP_SPECIAL_CHARS_SQL = f"SELECT tweet_url, {_SPECIAL_SQL.format(t='tweet')} AS result FROM capture_log"
NORMALIZE_WHITESPACE_SQL = f"SELECT tweet_url, {_SPACES_SQL.format(t='tweet')} AS result FROM capture_log"
CLEAN_POSTS_SQL = (
    f"SELECT tweet_url, {_CLEAN_FROM_LINK_FREE} AS cleaned FROM ({_LOG_LINK_FREE}) "
    "WHERE link_free IS NULL OR NOT starts_with(link_free, 'RT')"
)
CAPTURE_WORD_CLOUD_SQL = _rank_sql(_terms_sql(CLEAN_POSTS_SQL))

KEYWORD_TOP_TERMS_SQL = (
    f"WITH c AS ({_CAPTURED}), l AS (SELECT unnest(string_split(matched_keywords, ', ')) AS keyword, "
    f"{_URL_SQL.format(t='tweet')} AS link_free FROM c), "
    f"cl AS (SELECT keyword, {_CLEAN_FROM_LINK_FREE} AS cleaned FROM l WHERE NOT starts_with(link_free, 'RT')), "
    f"t AS (SELECT keyword, unnest(string_split({_lower('cleaned')}, ' ')) AS term FROM cl), "
    f"n AS (SELECT keyword, term, count(*) AS count FROM t WHERE term <> '' AND term NOT IN {sql_list()} GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY count DESC, term ASC) AS rank FROM n) "
    "SELECT keyword, CAST(rank AS INTEGER) AS rank, term, count FROM r WHERE rank <= 20"
)

DAILY_TOP_HASHTAGS_SQL = (
    f"WITH c AS ({_CAPTURED}), t AS (SELECT DISTINCT tweet_id, {_UTC_DAY.format(t='date')} AS day, "
    f"unnest(regexp_extract_all(replace(tweet, '&#', ''), '#([\\p{{L}}\\p{{M}}\\p{{N}}_]+)', 1)) AS tag FROM c), "
    f"n AS (SELECT day, {_lower('tag')} AS hashtag, count(DISTINCT tweet_id) AS posts FROM t GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag ASC) AS rank FROM n) "
    "SELECT day, CAST(rank AS INTEGER) AS rank, hashtag, posts FROM r WHERE rank <= 10"
)

# Each captured post once: its accepted copy that was received first.
FIRST_CAPTURED_SQL = (
    f"SELECT id AS tweet_id, tweet, created_at AS date FROM ({_ANNOTATED}) WHERE stage = 'accepted' "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1"
)

TRENDING_TERMS_SQL = (
    f"WITH p AS (SELECT tweet_id, CAST(date_trunc('week', {_UTC_DAY.format(t='date')}) AS DATE) AS week, {_URL_SQL.format(t='tweet')} AS link_free "
    f"FROM ({FIRST_CAPTURED_SQL})), totals AS (SELECT week, count(*) AS total FROM p GROUP BY week), "
    f"w AS (SELECT DISTINCT tweet_id, week, unnest(string_split({_lower(_CLEAN_FROM_LINK_FREE)}, ' ')) AS term FROM p WHERE NOT starts_with(link_free, 'RT')), "
    f"n AS (SELECT week, term, count(*) AS posts FROM w WHERE term <> '' AND term NOT IN {sql_list()} GROUP BY ALL), "
    "g AS (SELECT n.week, n.term, n.posts, coalesce(b.posts, 0) AS previous_posts, t.total, s.total AS previous_total FROM n "
    "JOIN totals t ON t.week = n.week JOIN totals s ON s.week = n.week - 7 LEFT JOIN n b ON b.week = n.week - 7 AND b.term = n.term), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY posts * previous_total - previous_posts * total DESC, term) AS rank "
    "FROM g WHERE posts * previous_total > previous_posts * total) "
    "SELECT week, CAST(rank AS INTEGER) AS rank, term, posts, previous_posts, posts / total - previous_posts / previous_total AS rise FROM r WHERE rank <= 20"
)


def backfill_sql(added: Sequence[str]) -> str:
    """SQL for the posts that a capture finds only once ``added`` keywords are tracked too."""
    every, old = _keywords_sql("tweet", [*tx.DEFAULT_KEYWORDS, *added]), _keywords_sql("tweet")
    return (
        f"WITH a AS (SELECT *, {every} AS found, {old} <> '' AS known FROM (SELECT *, {_decoded()} AS tweet FROM statuses WHERE lang = 'en') "
        f"WHERE tweet IS NOT NULL AND NOT {_spam_sql('tweet')} AND {every} <> '') "
        "SELECT tweet, found AS matched_keywords, created_at AS date, author.screen_name AS \"user\", source, id AS tweet_id, "
        f"'{tx.LINK_PREFIX}' || CAST(id AS VARCHAR) AS tweet_url FROM a WHERE id NOT IN (SELECT id FROM a WHERE known) "
        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1"
    )


_CAPTURE_TIME = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(date || '+00:00', '%Y-%m-%d %H:%M:%S%z') "
    "WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+]00:00') "
    "THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') END"
)
CAPTURE_TYPED_READ_SQL = (
    f"SELECT tweet, matched_keywords, {_CAPTURE_TIME} AS date, user_name, source, "
    "CASE WHEN regexp_full_match(tweet_id, '[0-9]+') THEN TRY_CAST(tweet_id AS BIGINT) END AS tweet_id, tweet_url "
    "FROM capture_log"
)
