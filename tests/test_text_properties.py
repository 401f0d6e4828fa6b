"""Random texts: the capture and cleaning expressions agree with plain-Python statements of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from textpulse.functions import text as tx
from textpulse.operators.capture import capture_records
from textpulse.operators.terms import clean_posts
from textpulse.sources.schemas import STATUS

# Pieces that exercise every rule: entities, delimiters, keyword spellings, markers, links,
# white space and characters outside ASCII (all made up for the test).
PIECES = [
    "&amp;", "&lt;", "&gt;", "&quot;", "&#39;", "&amp;lt;", ";", "\\u00e9", "#Covid19", "covid19",
    "CORONAVIRUS", "corona", "RT", "ALERT", "@", "#", " ", "  ", "\t", "\n", " ", "https://t.co/x1",
    "http://a.b/c-d?e", "café", "\U0001F637", "word", "Stay", "x", "'", "-",
]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


def decoded(t):
    for entity, plain in tx.ENTITY_REPLACEMENTS:
        t = t.replace(entity, plain)
    return t.replace(";", " ").replace("\\u", " ")


def lower(s):
    return s.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def expected_capture(rows):
    out = set()
    for sid, text, lang in rows:
        if lang != "en" or text is None:
            continue
        d = decoded(text)
        kws = [k for k in tx.DEFAULT_KEYWORDS if lower(k) in lower(d)]
        spam = "RT" in d or d.count("@") > 1 or d.count("#") > 2
        if kws and not spam:
            out.add((sid, d, ", ".join(kws)))
    return out


def expected_clean(text):
    if text is None:
        return None
    link_free = re.sub(r"https?://[A-Za-z0-9./]*", "", text)
    if link_free.startswith("RT"):
        return "dropped"
    return re.sub(" +", " ", re.sub("[^A-Za-z0-9]", " ", link_free)).strip(" ")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), TEXTS), st.sampled_from(["en", "es", None])), min_size=1, max_size=60))
def test_capture_rules_match_python(spark, cases):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(cases)]
    statuses = spark.createDataFrame(
        [(i, t, None, ("u",), None, None, "web", lang) for i, t, lang in rows], STATUS
    )
    got = {(r["tweet_id"], r["tweet"], r["matched_keywords"]) for r in capture_records(statuses).collect()}
    assert got == expected_capture(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXTS), min_size=1, max_size=60))
def test_cleaning_matches_python(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i INT, tweet STRING")
    got = {r["i"]: r["cleaned"] for r in clean_posts(df).select("i", "cleaned").collect()}
    for i, t in enumerate(texts):
        want = expected_clean(t)
        if want == "dropped":
            assert i not in got, t
        else:
            assert got[i] == want, t
