"""Data-quality profile of the raw reviews, to accept or reject a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.votes import VOTE_PATTERN

LATE_SECONDS = 3 * 86400

CHECKS = (
    "asin_null",
    "overall_null",
    "reviewer_null",
    "time_null",
    "text_null",
    "text_empty",
    "overall_out_of_range",
    "vote_unparseable",
    "exact_repeats",
    "redelivered",
    "late",
)


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's JSON form (timestamps to the microsecond, in UTC):
    equal rows, equal digests.

    Comparing 32-byte digests instead of whole rows keeps the shuffle of a
    duplicate count small however wide the rows are; a collision among
    SHA-256 digests is not a practical concern at any table size.
    """
    as_json = F.to_json(
        F.struct(*[F.col(c) for c in df.columns]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    )
    return F.unhex(F.sha2(as_json, 256))


def late_landing(landed_at: F.Column, seconds: F.Column, limit: int = LATE_SECONDS) -> F.Column:
    """True when a row landed more than ``limit`` seconds after its review time."""
    return F.unix_micros(landed_at) - seconds * F.lit(1_000_000) > F.lit(limit * 1_000_000)


def review_quality_profile(reviews: DataFrame) -> DataFrame:
    """One row per check with the rows failing it and the table's row count."""
    c = F.col
    per_row = reviews.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(c("asin").isNull()).alias("asin_null"),
        F.count_if(c("overall").isNull()).alias("overall_null"),
        F.count_if(c("reviewerID").isNull()).alias("reviewer_null"),
        F.count_if(c("unixReviewTime").isNull()).alias("time_null"),
        F.count_if(c("reviewText").isNull()).alias("text_null"),
        F.count_if(c("reviewText") == "").alias("text_empty"),
        F.count_if(~c("overall").isin([1.0, 2.0, 3.0, 4.0, 5.0])).alias("overall_out_of_range"),
        F.count_if(~c("vote").rlike(VOTE_PATTERN)).alias("vote_unparseable"),
        F.count_if(late_landing(c("landed_at"), c("unixReviewTime"))).alias("late"),
    )
    copies = (
        reviews.groupBy(row_digest(reviews).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(c("n") - 1), F.lit(0)).alias("exact_repeats"))
    )
    key = ["asin", "reviewerID", "unixReviewTime"]
    keyed = reviews.where(c("asin").isNotNull() & c("reviewerID").isNotNull() & c("unixReviewTime").isNotNull())
    redelivered = (
        keyed.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(c("n") - 1), F.lit(0)).alias("redelivered"))
    )
    wide = per_row.select(
        "*", copies.scalar().alias("exact_repeats"), redelivered.scalar().alias("redelivered")
    )
    pairs = ", ".join(f"'{name}', CAST(`{name}` AS BIGINT)" for name in CHECKS)
    return wide.selectExpr(f"stack({len(CHECKS)}, {pairs}) AS (check, failing_rows)", "total_rows")


REVIEW_QUALITY_PROFILE_SQL = """
WITH t AS (SELECT * FROM reviews),
c AS (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE asin IS NULL) AS asin_null,
    count(*) FILTER (WHERE overall IS NULL) AS overall_null,
    count(*) FILTER (WHERE reviewerID IS NULL) AS reviewer_null,
    count(*) FILTER (WHERE unixReviewTime IS NULL) AS time_null,
    count(*) FILTER (WHERE reviewText IS NULL) AS text_null,
    count(*) FILTER (WHERE reviewText = '') AS text_empty,
    count(*) FILTER (WHERE overall NOT IN (1, 2, 3, 4, 5)) AS overall_out_of_range,
    count(*) FILTER (WHERE NOT regexp_full_match(vote,
      '[ \\t\\n\\x0B\\f\\r]*[+-]?[0-9]+(\\.[0-9]+)?[ \\t\\n\\x0B\\f\\r]*')) AS vote_unparseable,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS exact_repeats,
    count(*) FILTER (WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL)
      - (SELECT count(*) FROM (SELECT DISTINCT asin, reviewerID, unixReviewTime FROM t
                               WHERE asin IS NOT NULL AND reviewerID IS NOT NULL
                                 AND unixReviewTime IS NOT NULL)) AS redelivered,
    count(*) FILTER (WHERE epoch_us(landed_at) - unixReviewTime * 1000000 > 259200000000) AS late
  FROM t)
SELECT name AS check, CAST(value AS BIGINT) AS failing_rows, total_rows FROM c
UNPIVOT (value FOR name IN (asin_null, overall_null, reviewer_null, time_null, text_null, text_empty,
                            overall_out_of_range, vote_unparseable, exact_repeats, redelivered, late))
"""


def late_landing_report(reviews: DataFrame, limit_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per UTC landing day of the raw reviews: rows landed, rows with a review
    time, rows that landed late (more than ``limit_seconds`` after the review
    time), the late share (4 places) and the median and largest landing
    delay of the late rows in whole days.

    Delays are counted in whole days, so the exact median keeps one counter
    per distinct day count and stays cheap at any size.
    """
    c = F.col
    delay_days = F.floor(
        (F.unix_micros("landed_at") - c("unixReviewTime") * F.lit(1_000_000)) / F.lit(86_400_000_000)
    )
    rows = reviews.select(
        F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int")).alias(
            "landing_day"
        ),
        c("unixReviewTime").isNotNull().alias("timed"),
        F.coalesce(late_landing(c("landed_at"), c("unixReviewTime"), limit_seconds), F.lit(False)).alias("late"),
        delay_days.alias("delay_days"),
    )
    g = rows.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("landed_reviews"),
        F.count_if("timed").alias("timed_reviews"),
        F.count_if("late").alias("late_reviews"),
        F.median(F.when(c("late"), c("delay_days"))).alias("median_delay_days"),
        F.max(F.when(c("late"), c("delay_days"))).alias("max_delay_days"),
    )
    return g.select(
        "landing_day",
        "landed_reviews",
        "timed_reviews",
        "late_reviews",
        F.when(c("timed_reviews") > 0, F.round(c("late_reviews") / c("timed_reviews"), 4)).alias("late_share"),
        "median_delay_days",
        "max_delay_days",
    ).orderBy("landing_day")


LATE_LANDING_REPORT_SQL = """
SELECT landing_day, count(*) AS landed_reviews, count(*) FILTER (WHERE timed) AS timed_reviews,
       count(*) FILTER (WHERE late) AS late_reviews,
       CASE WHEN count(*) FILTER (WHERE timed) > 0
            THEN CAST(round(CAST(CAST(count(*) FILTER (WHERE late) / count(*) FILTER (WHERE timed) AS VARCHAR)
                                 AS DECIMAL(38,20)), 4) AS DOUBLE) END AS late_share,
       quantile_cont(delay_days, 0.5) FILTER (WHERE late) AS median_delay_days,
       max(delay_days) FILTER (WHERE late) AS max_delay_days
FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day,
             unixReviewTime IS NOT NULL AS timed,
             coalesce(epoch_us(landed_at) - unixReviewTime * 1000000 > 259200000000, false) AS late,
             CAST(floor((epoch_us(landed_at) - unixReviewTime * 1000000) / 86400000000) AS BIGINT) AS delay_days
      FROM reviews)
GROUP BY landing_day ORDER BY landing_day
"""
