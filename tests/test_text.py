"""Edge cases of the text expressions, on small rows built here (all made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textpulse.functions import text as tx
from textpulse.functions.casts import capture_time, count_to_int, feed_time, id_to_long, iso_utc_time, utc_day
from textpulse.operators.terms import clean_posts

# (input, decoded, keywords, passes spam rules, cleaned after links/special chars/spaces)
TEXT_CASES = [
    ("Stay home #COVID19", "Stay home #COVID19", "#Covid19, Covid19", True, "Stay home COVID19"),
    ("Coronavirus &amp; flu; a &lt; b", "Coronavirus & flu  a < b", "Coronavirus", True, "Coronavirus flu a b"),
    ("&amp;lt;3 covid19", "<3 covid19", "Covid19", True, "3 covid19"),
    ("it&#39;s Bob&#39;s &#39;x&#39;", "it's Bob's 'x'", "", True, "it s Bob s x"),
    ("&#62; x", "&#62  x", "", True, "62 x"),
    ("RT @a: covid19", "RT @a: covid19", "Covid19", False, None),
    ("ALERT covid19", "ALERT covid19", "Covid19", False, "ALERT covid19"),
    ("@a hi", "@a hi", "", True, "a hi"),
    ("@a @b hi", "@a @b hi", "", False, "a b hi"),
    ("#a #b", "#a #b", "", True, "a b"),
    ("#a #b #c", "#a #b #c", "", False, "a b c"),
    ("see https://t.co/Ab1 now", "see https://t.co/Ab1 now", "", True, "see now"),
    ("http://a.b/c-d?x=1", "http://a.b/c-d?x=1", "", True, "d x 1"),
    ("café 😷 ok", "café 😷 ok", "", True, "caf ok"),
    ("Rowling Tweets", "Rowling Tweets", "", True, "Rowling Tweets"),
    ("a\\u00e9", "a 00e9", "", True, "a 00e9"),
    ("#covid19pandemic CORONAVIRUS's", "#covid19pandemic CORONAVIRUS's", "#Covid19, Covid19, Coronavirus", True, "covid19pandemic CORONAVIRUS s"),
    ("COVID-19 and corona virus", "COVID-19 and corona virus", "", True, "COVID 19 and corona virus"),
    ("", "", "", True, ""),
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, c[0]) for i, c in enumerate(TEXT_CASES)] + [(len(TEXT_CASES), None)]
    return spark.createDataFrame(rows, "i INT, t STRING")


def test_decode_keywords_spam_clean(texts):
    out = texts.select(
        "i",
        tx.decoded_text("t").alias("d"),
        tx.join_keywords(tx.matched_keyword_array(tx.decoded_text("t"))).alias("k"),
        (~tx.is_spam(tx.decoded_text("t"))).alias("ok"),
    )
    got = {r["i"]: r for r in out.collect()}
    for i, (_, decoded, keywords, ok, _) in enumerate(TEXT_CASES):
        assert got[i]["d"] == decoded, TEXT_CASES[i]
        assert got[i]["k"] == keywords, TEXT_CASES[i]
        assert got[i]["ok"] is ok, TEXT_CASES[i]
    null_row = got[len(TEXT_CASES)]
    assert null_row["d"] is None and null_row["k"] == "" and null_row["ok"] is None


def test_cleaning_chain(texts):
    cleaned = {r["i"]: r["cleaned"] for r in clean_posts(texts.select("i", F.col("t").alias("tweet")).select("i", tx.decoded_text("tweet").alias("tweet"))).collect()}
    for i, case in enumerate(TEXT_CASES):
        if case[4] is None:
            assert i not in cleaned, "a text starting with RT after link removal is dropped"
        else:
            assert cleaned[i] == case[4], case
    assert cleaned[len(TEXT_CASES)] is None, "NULL text stays NULL and keeps its row"


def test_strip_special_chars_keeps_length_in_code_points(spark):
    df = spark.createDataFrame([("a😷b\tc\né",)], "t STRING")
    assert df.select(tx.strip_special_chars("t")).first()[0] == "a b c  "


def test_normalize_spaces_only_touches_u0020(spark):
    df = spark.createDataFrame([("  a   b \n",), ("   ",), ("\t x \t",)], "t STRING")
    got = [r[0] for r in df.select(tx.normalize_spaces("t")).collect()]
    assert got == ["a b \n", "", "\t x \t"]


def test_remove_pattern_takes_longest_match(spark):
    df = spark.createDataFrame([("hi @ab_1c! @x @",)], "t STRING")
    assert df.select(tx.remove_pattern("t", tx.MENTION_PATTERN)).first()[0] == "hi !  @"


def test_strip_urls_is_case_sensitive_and_stops_at_other_chars(spark):
    df = spark.createDataFrame([("HTTP://A.B x https://a.b/c_d",)], "t STRING")
    assert df.select(tx.strip_urls("t")).first()[0] == "HTTP://A.B x _d"


def test_terms_drop_stop_words_and_empties(spark):
    df = spark.createDataFrame([("The cat and THE Dog  ",)], "cleaned STRING")
    terms = df.select(F.explode(tx.words("cleaned")).alias("w")).where(tx.is_term("w"))
    assert [r[0] for r in terms.collect()] == ["cat", "dog"]


def test_count_cast(spark):
    vals = ["", "12.7", " 12 ", "1e3", "3000000000", "-3.9", "+5", "n/a", "1,000", "12\n", "12.", None, "2147483647"]
    df = spark.createDataFrame([(v,) for v in vals], "c STRING")
    got = [r[0] for r in df.select(count_to_int("c")).collect()]
    assert got == [None, 12, 12, None, None, -3, 5, None, None, None, 12, None, 2147483647]


def test_id_and_time_casts(spark):
    df = spark.createDataFrame(
        [("123", "2020-04-01 10:22:03", "2020-04-01T10:22:03Z", "Wed Apr 01 10:22:03 +0000 2020"),
         ("12a", "2020-04-01T10:22:03+00:00", "2020-04-01T10:22:03.25Z", "Wed Apr 01 10:22:03 +0200 2020"),
         ("99999999999999999999", "2020-04-01T10:22:03", "2020-04-01 10:22:03", "bad"),
         ("-1", "2020-02-30 10:00:00", None, None)],
        "i STRING, c STRING, iso STRING, feed STRING",
    )
    rows = df.select(
        id_to_long("i").alias("i"),
        F.unix_seconds(capture_time("c")).alias("c"),
        F.unix_micros(iso_utc_time("iso")).alias("iso"),
        F.unix_seconds(feed_time("feed")).alias("f"),
        F.unix_seconds(feed_time("iso")).alias("f_iso"),
    ).collect()
    t = 1585736523  # 2020-04-01 10:22:03 UTC
    assert rows[0]["i"] == 123 and rows[0]["c"] == t and rows[0]["iso"] == t * 1_000_000 and rows[0]["f"] == t
    assert rows[0]["f_iso"] == t
    assert rows[1]["i"] is None and rows[1]["c"] == t and rows[1]["iso"] == t * 1_000_000 + 250_000
    assert rows[1]["f"] == t - 7200
    assert rows[2]["i"] is None and rows[2]["c"] is None and rows[2]["iso"] is None and rows[2]["f"] is None
    assert rows[3]["i"] is None and rows[3]["c"] is None


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(1585699200 - 1,), (1585699200,)], "s LONG").select(F.timestamp_seconds("s").alias("ts"))
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [str(r[0]) for r in df.select(utc_day("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert got == ["2020-03-31", "2020-04-01"]


def test_hashtags_fold_case_and_count_once_per_post(spark):
    from datetime import datetime, timezone

    from textpulse.operators.terms import daily_top_hashtags

    day = datetime(2020, 4, 2, 23, 30, tzinfo=timezone.utc)
    # Captured posts made up for the test.
    rows = [("#Covid19 and #COVID19 #stay_home", day), ("# alone, #Covid19!", day), ("a &#62; b #Café", day)]
    df = spark.createDataFrame(rows, "tweet STRING, date TIMESTAMP")
    got = [(r["rank"], r["hashtag"], r["posts"]) for r in daily_top_hashtags(df).orderBy("rank").collect()]
    assert got == [(1, "covid19", 2), (2, "café", 1), (3, "stay_home", 1)]
