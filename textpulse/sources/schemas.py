"""Explicit schemas of every input and output record.

Readers always pass one of these, so no job pays an extra pass for schema inference and
a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
        T.StructField("author", T.StructType([T.StructField("screen_name", T.StringType())])),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

FEED_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# The JSON object of one status as the feed delivers it. created_at stays text here because
# the feed uses two formats; ``sources.feed`` parses it.
FEED_STATUS_JSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
        T.StructField("author", T.StructType([T.StructField("screen_name", T.StringType())])),
        T.StructField("created_at", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

# A saved capture file as read with its header: every field is text.
CAPTURE_LOG = T.StructType(
    [
        T.StructField("tweet", T.StringType()),
        T.StructField("matched_keywords", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("tweet_id", T.StringType()),
        T.StructField("tweet_url", T.StringType()),
    ]
)

# The same file once typed.
CAPTURE_LOG_TYPED = T.StructType(
    [
        T.StructField("tweet", T.StringType()),
        T.StructField("matched_keywords", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("tweet_url", T.StringType()),
    ]
)

# The seven-field record a capture job appends.
CAPTURE_RECORD = T.StructType(
    [
        T.StructField("tweet", T.StringType()),
        T.StructField("matched_keywords", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("user", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("tweet_url", T.StringType()),
    ]
)

# A capture record with the arrival time of the status copy it came from.
CAPTURE_RECORD_ARRIVAL = T.StructType([*CAPTURE_RECORD.fields, T.StructField("received_at", T.TimestampType())])

QUARANTINE_RECORD = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# The six-column labelled sentiment file.
TRAINING_POST = T.StructType(
    [
        T.StructField("target", T.IntegerType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("tweet_date", T.StringType()),
        T.StructField("query_term", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

COUNTRY_ENTRY = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("total_confirmed", T.LongType()),
        T.StructField("new_confirmed", T.LongType()),
        T.StructField("date", T.StringType()),
    ]
)

SUMMARY_PAYLOAD = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "global",
            T.StructType(
                [
                    T.StructField("total_confirmed", T.LongType()),
                    T.StructField("new_confirmed", T.LongType()),
                    T.StructField("total_deaths", T.LongType()),
                ]
            ),
        ),
        T.StructField("countries", T.ArrayType(COUNTRY_ENTRY)),
    ]
)

TIMELINE_POINT = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("cases", T.StringType()),
        T.StructField("deaths", T.StringType()),
        T.StructField("recovered", T.StringType()),
    ]
)

PROVINCE_REPORT = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("confirmed", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

COUNTRY_CODE = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("code", T.StringType())]
)

STATE_CODE = T.StructType(
    [T.StructField("state", T.StringType()), T.StructField("code", T.StringType())]
)

TABLE_SCHEMAS = {
    "statuses": STATUS,
    "feed_lines": FEED_LINE,
    "capture_log": CAPTURE_LOG,
    "training_posts": TRAINING_POST,
    "summary_payloads": SUMMARY_PAYLOAD,
    "timeline_points": TIMELINE_POINT,
    "province_reports": PROVINCE_REPORT,
    "country_codes": COUNTRY_CODE,
    "state_codes": STATE_CODE,
}
