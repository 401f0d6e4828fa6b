r"""Strict casts of text fields: counts, ids and timestamps.

Patterns end in ``\z`` (end of input), not ``$``, which in Java regex also matches before
a final line break.

Spark 4 runs with ANSI mode, where a plain cast of bad text raises. These helpers accept
exactly the documented forms and give NULL for anything else, without raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Count text: optional spaces, optional sign, digits, optional '.' and any digits, optional spaces.
COUNT_PATTERN = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"

# Decimal id: digits only.
ID_PATTERN = r"^[0-9]+\z"

# Capture-file time: 'YYYY-MM-DD HH:MM:SS' (UTC) or the same with 'T' and a '+00:00' offset.
CAPTURE_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( ([0-9]{2}:[0-9]{2}:[0-9]{2})|T([0-9]{2}:[0-9]{2}:[0-9]{2})\+00:00)\z"

# ISO-8601 instant in UTC with optional fractional seconds, e.g. '2020-04-01T10:22:03.5Z'.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"

# The feed's legacy form 'Wed Apr 01 10:22:03 +0000 2020'; the weekday is checked and dropped.
LEGACY_TIME_PATTERN = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4})\z"
LEGACY_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_to_int(c: Column | str) -> Column:
    """Integer part of a count text ('12.7' and '12.' -> 12, ' 12 ' -> 12); NULL if malformed or outside 32 bits."""
    c = _col(c)
    whole = F.regexp_extract(c, COUNT_PATTERN, 1)
    return F.when(c.rlike(COUNT_PATTERN), whole.try_cast("int"))


def count_is_rejected(c: Column | str) -> Column:
    """Present (not NULL, not blank) but not castable by ``count_to_int``."""
    c = _col(c)
    return c.isNotNull() & (F.btrim(c, F.lit(" ")) != "") & count_to_int(c).isNull()


def id_to_long(c: Column | str) -> Column:
    """BIGINT from decimal-digit text that fits in 64 bits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ID_PATTERN), c.try_cast("bigint"))


def capture_time(c: Column | str) -> Column:
    """UTC instant of a capture-file time text, NULL for any other form."""
    c = _col(c)
    day = F.regexp_extract(c, CAPTURE_TIME_PATTERN, 1)
    clock = F.concat(F.regexp_extract(c, CAPTURE_TIME_PATTERN, 3), F.regexp_extract(c, CAPTURE_TIME_PATTERN, 4))
    stamp = F.concat(day, F.lit(" "), clock, F.lit("+00:00"))
    return F.when(c.rlike(CAPTURE_TIME_PATTERN), F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def iso_utc_time(c: Column | str) -> Column:
    """UTC instant of ISO text ending in 'Z' (fractional seconds optional), else NULL."""
    return F.try_to_timestamp(_col(c), F.lit(ISO_UTC_FORMAT))


def feed_time(c: Column | str) -> Column:
    """UTC instant of a feed ``created_at``: ISO-8601 'Z' form or the legacy weekday form."""
    c = _col(c)
    legacy = F.try_to_timestamp(F.regexp_extract(c, LEGACY_TIME_PATTERN, 2), F.lit(LEGACY_TIME_FORMAT))
    return F.coalesce(
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+Z\z"), iso_utc_time(c)),
        F.when(c.rlike(LEGACY_TIME_PATTERN), legacy),
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
