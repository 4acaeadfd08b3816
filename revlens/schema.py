"""Declared schemas for every input table and stored record.

Declaring the schema avoids an inference pass over the input (a full extra
scan for JSON) and keeps identifiers such as ``0000000024`` as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("vote", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Review fields as they appear in one landed JSON line (no landing time).
REVIEW_FIELDS = T.StructType([f for f in REVIEWS.fields if f.name != "landed_at"])

REVIEW_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Lines that the feed sent again for landed ones.
LINE_RESENDS = T.StructType(
    [
        T.StructField("resend_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("resent_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

PRODUCT_META = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("category", T.ArrayType(T.StringType())),
        T.StructField("price", T.StringType()),
        T.StructField("rank", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("description", T.ArrayType(T.StringType())),
    ]
)

LOOKUP_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error_kind", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

NAME_RECORDS = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

TABLES = {
    "reviews": REVIEWS,
    "review_lines": REVIEW_LINES,
    "line_resends": LINE_RESENDS,
    "product_meta": PRODUCT_META,
    "lookup_responses": LOOKUP_RESPONSES,
    "name_cache": NAME_RECORDS,
}

