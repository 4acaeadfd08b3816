"""One summary row per product, for product pages and quality reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import parse_vote
from revlens.operators.prepare import rated_reviews
from revlens.operators.sqlcheck import RATED, VOTE, rnd


def product_report_card(reviews: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Volume, rating, spread, verification, votes, time span and the number
    of outlier reviews (rounded gap from the product mean beyond
    ``threshold``) of every product.

    The outlier count is decided per (product, rating value) and summed, so
    no review-level join is needed.
    """
    r = rated_reviews(reviews)
    t = F.timestamp_seconds("unixReviewTime")
    base = r.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("overall").alias("m"),
        F.stddev_samp("overall").alias("s"),
        F.count_if(F.col("verified")).alias("verified_reviews"),
        F.count("reviewText").alias("text_reviews"),
        F.coalesce(F.sum(parse_vote("vote")), F.lit(0)).cast("bigint").alias("total_votes"),
        F.min(t).alias("first_review"),
        F.max(t).alias("last_review"),
    )
    hist = r.groupBy("asin", "overall").agg(F.count(F.lit(1)).alias("rows"))
    flagged = (
        hist.join(base.select("asin", "m"), "asin")
        .where(F.abs(F.round(F.col("overall") - F.col("m"), 2)) > threshold)
        .groupBy("asin")
        .agg(F.sum("rows").alias("outlier_reviews"))
    )
    return base.join(flagged, "asin", "left").select(
        "asin",
        "review_count",
        F.round("m", 2).alias("avg_rating"),
        F.round("s", 2).alias("std_rating"),
        "verified_reviews",
        "text_reviews",
        "total_votes",
        "first_review",
        "last_review",
        F.coalesce(F.col("outlier_reviews"), F.lit(0)).cast("bigint").alias("outlier_reviews"),
    )


PRODUCT_REPORT_CARD_SQL = f"""
WITH r AS (SELECT *, avg(overall) OVER (PARTITION BY asin) AS m FROM {RATED})
SELECT asin, count(*) AS review_count, {rnd('avg(overall)', 2)} AS avg_rating,
       {rnd('stddev_samp(overall)', 2)} AS std_rating,
       count(*) FILTER (WHERE verified) AS verified_reviews, count(reviewText) AS text_reviews,
       CAST(coalesce(sum({VOTE}), 0) AS BIGINT) AS total_votes,
       min(to_timestamp(unixReviewTime)) AS first_review, max(to_timestamp(unixReviewTime)) AS last_review,
       count(*) FILTER (WHERE abs({rnd('overall - m', 2)}) > 2) AS outlier_reviews
FROM r GROUP BY asin
"""
