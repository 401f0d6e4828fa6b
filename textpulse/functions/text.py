"""Column expressions for status text: decoding, keyword tagging, spam rules and cleaning.

Everything here is a ``Column -> Column`` function built from Spark's native string
functions, so it runs inside whole-stage code generation, works the same on batch and
streaming DataFrames, and never round-trips rows through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from textpulse.functions.stopwords import ENGLISH_STOP_WORDS

# Keywords a capture tracks, in list order and list spelling.
DEFAULT_KEYWORDS = ("#Covid19", "Covid19", "Coronavirus")

# Permalink prefix of a status; the decimal id follows it.
LINK_PREFIX = "https://chirp.invalid/statuses/"

# HTML entities decoded in capture text, applied one after another in this order.
ENTITY_REPLACEMENTS = (
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
)

# After decoding, each of these becomes one space.
DELIMITERS = (";", "\\u")

# Spam rules: the retweet marker anywhere, or too many mentions or hashtags.
RETWEET_MARKER = "RT"
MAX_MENTIONS = 1
MAX_HASHTAGS = 2

# A link: http or https, '://', then the longest run of ASCII letters, digits, '.' and '/'.
URL_PATTERN = r"https?://[A-Za-z0-9./]*"

# Everything but ASCII letters and digits, one code point at a time.
NON_ALPHANUMERIC_PATTERN = r"[^A-Za-z0-9]"

# Mentions, the default pattern of ``remove_pattern``.
MENTION_PATTERN = r"@[A-Za-z0-9_]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only; every other character is left as it is."""
    return F.translate(_col(c), _UPPER, _LOWER)


def ascii_lower_text(s: str) -> str:
    return s.translate(str.maketrans(_UPPER, _LOWER))


def full_text(status_prefix: str = "") -> Column:
    """The extended text when present, else the short text."""
    p = status_prefix
    return F.coalesce(F.col(f"{p}extended_tweet.full_text"), F.col(f"{p}text"))


def decode_entities(c: Column | str) -> Column:
    """Decode the five common HTML entities in fixed order ('&amp;' first)."""
    out = _col(c)
    for entity, plain in ENTITY_REPLACEMENTS:
        out = F.replace(out, F.lit(entity), F.lit(plain))
    return out


def scrub_delimiters(c: Column | str) -> Column:
    """Turn each ';' and each two-character backslash-u into one space."""
    out = _col(c)
    for d in DELIMITERS:
        out = F.replace(out, F.lit(d), F.lit(" "))
    return out


def decoded_text(c: Column | str) -> Column:
    """Entity decoding followed by delimiter scrubbing: the text a capture saves."""
    return scrub_delimiters(decode_entities(c))


def keyword_flags(text: Column | str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> list[Column]:
    """One boolean per keyword: does it occur in the text, ignoring ASCII case?"""
    low = ascii_lower(text)
    return [F.coalesce(low.contains(ascii_lower_text(k)), F.lit(False)) for k in keywords]


def matched_keyword_array(text: Column | str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> Column:
    """The keywords found in the text, in list order and list spelling ([] for NULL text)."""
    low = ascii_lower(text)
    hits = [F.when(low.contains(ascii_lower_text(k)), F.lit(k)) for k in keywords]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def join_keywords(keyword_array: Column | str) -> Column:
    """Matched keywords joined by ', '; '' when none matched."""
    return F.array_join(_col(keyword_array), ", ")


def any_keyword(text: Column | str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> Column:
    flags = keyword_flags(text, keywords)
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def char_count(c: Column | str, ch: str) -> Column:
    """How many times the single character ``ch`` occurs."""
    c = _col(c)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def is_spam(
    text: Column | str,
    marker: str = RETWEET_MARKER,
    max_mentions: int = MAX_MENTIONS,
    max_hashtags: int = MAX_HASHTAGS,
) -> Column:
    """Retweet-like or tag-stuffed: the marker anywhere (case-sensitive), or too many '@' / '#'."""
    t = _col(text)
    return t.contains(marker) | (char_count(t, "@") > max_mentions) | (char_count(t, "#") > max_hashtags)


def remove_pattern(c: Column | str, pattern: str) -> Column:
    """Delete every match of a regular expression."""
    return F.regexp_replace(_col(c), pattern, "")


def strip_urls(c: Column | str) -> Column:
    return remove_pattern(c, URL_PATTERN)


def starts_with_marker(c: Column | str, marker: str = RETWEET_MARKER) -> Column:
    return _col(c).startswith(marker)


def strip_special_chars(c: Column | str) -> Column:
    """Every code point other than A-Z, a-z, 0-9 becomes one space; case is kept."""
    return F.regexp_replace(_col(c), NON_ALPHANUMERIC_PATTERN, " ")


def normalize_spaces(c: Column | str) -> Column:
    """Collapse runs of U+0020 to one and trim them from both ends; other white space stays."""
    return F.btrim(F.regexp_replace(_col(c), " +", " "), F.lit(" "))


def clean_for_terms(link_free: Column | str) -> Column:
    """Letters and digits only, with single inner spaces (applied after link removal)."""
    return normalize_spaces(strip_special_chars(link_free))


def strip_urls_sql(expr: str) -> str:
    """``strip_urls`` as Spark SQL text over the expression ``expr`` (for SQL pipeline stages)."""
    return f"regexp_replace({expr}, '{URL_PATTERN}', '')"


def strip_special_chars_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{NON_ALPHANUMERIC_PATTERN}', ' ')"


def normalize_spaces_sql(expr: str) -> str:
    return f"btrim(regexp_replace({expr}, ' +', ' '), ' ')"


def words(cleaned: Column | str) -> Column:
    """Candidate terms of a cleaned text: ASCII lower case, split on single spaces."""
    return F.split(ascii_lower(cleaned), " ")


def is_term(word: Column | str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> Column:
    """A word counts as a term unless it is empty or a stop word (a hash-set lookup)."""
    w = _col(word)
    return (w != "") & ~w.isin(list(stop_words))


def permalink(id_col: Column | str, prefix: str = LINK_PREFIX) -> Column:
    return F.concat(F.lit(prefix), _col(id_col).cast("string"))
