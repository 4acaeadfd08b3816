"""Product and reviewer rankings built on one per-product summary.

Every top-k here is ``orderBy(...).limit(k)`` with a total order, which
Spark plans as a per-task bounded heap followed by one merge
(``TakeOrderedAndProject``): no full sort and no single-task bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import parse_vote
from revlens.operators.prepare import rated_reviews
from revlens.operators.sqlcheck import RATED, VOTE, rnd


def check_limit(limit: int | None) -> None:
    if limit is not None and limit < 0:
        raise ValueError(f"limit must be zero or more, got {limit}")


def product_summary(reviews: DataFrame) -> DataFrame:
    """One row per product: review count, rating sum and unrounded mean."""
    return (
        rated_reviews(reviews)
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("overall").alias("rating_sum"))
        .withColumn("avg_score", F.col("rating_sum") / F.col("review_count"))
    )


def _ranked(summary: DataFrame) -> DataFrame:
    return summary.select("asin", "review_count", F.round("avg_score", 2).alias("avg_rating"))


def top_reviewed(reviews: DataFrame, limit: int = 1000, summary: DataFrame | None = None) -> DataFrame:
    """Products with the most reviews, then by id; mean rating to 2 places."""
    check_limit(limit)
    s = _ranked(summary if summary is not None else product_summary(reviews))
    return s.orderBy(F.desc("review_count"), F.asc("asin")).limit(limit)


def top_rated(
    reviews: DataFrame,
    min_reviews: int = 10,
    limit: int = 1000,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Best rounded mean among products with at least ``min_reviews`` reviews;
    ties by more reviews, then id."""
    check_limit(limit)
    s = _ranked(summary if summary is not None else product_summary(reviews))
    return (
        s.where(F.col("review_count") >= min_reviews)
        .orderBy(F.desc("avg_rating"), F.desc("review_count"), F.asc("asin"))
        .limit(limit)
    )


def worst_rated(
    reviews: DataFrame,
    min_reviews: int = 10,
    limit: int = 1000,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Lowest rounded mean among products with at least ``min_reviews`` reviews;
    ties by more reviews, then id."""
    check_limit(limit)
    s = _ranked(summary if summary is not None else product_summary(reviews))
    return (
        s.where(F.col("review_count") >= min_reviews)
        .orderBy(F.asc("avg_rating"), F.desc("review_count"), F.asc("asin"))
        .limit(limit)
    )


def product_scores(reviews: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Unrounded mean and count for every product, best first, then id."""
    s = summary if summary is not None else product_summary(reviews)
    return s.select("asin", "avg_score", "review_count").orderBy(F.desc("avg_score"), F.asc("asin"))


def reviewer_summary(reviews: DataFrame) -> DataFrame:
    """One row per reviewer id (NULL is one group): review count and rating sum."""
    return (
        rated_reviews(reviews)
        .groupBy("reviewerID")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("overall").alias("rating_sum"))
    )


def top_reviewers(reviews: DataFrame, limit: int = 1000, summary: DataFrame | None = None) -> DataFrame:
    """Most active reviewers (NULL id is one group, sorted last on ties)."""
    check_limit(limit)
    s = summary if summary is not None else reviewer_summary(reviews)
    return (
        s.select(
            "reviewerID",
            "review_count",
            F.round(F.col("rating_sum") / F.col("review_count"), 2).alias("avg_rating_given"),
        )
        .orderBy(F.desc("review_count"), F.asc_nulls_last("reviewerID"))
        .limit(limit)
    )


def helpful_reviews(
    reviews: DataFrame, min_votes: int = 5, limit: int | None = 1000, strip_separators: bool = False
) -> DataFrame:
    """Individual reviews with at least ``min_votes`` helpful votes, most first."""
    check_limit(limit)
    r = rated_reviews(reviews).where(F.col("vote").isNotNull())
    out = (
        r.select("asin", "overall", parse_vote("vote", strip_separators).try_cast("int").alias("vote_count"))
        .where(F.col("vote_count") >= min_votes)
        .orderBy(F.desc("vote_count"), F.asc("asin"), F.asc("overall"))
    )
    return out.limit(limit) if limit is not None else out


def reviewer_activity_summary(reviews: DataFrame) -> DataFrame:
    """One row per known reviewer: volume, product breadth, mean rating given,
    verified count and first and last review times."""
    r = rated_reviews(reviews).where(F.col("reviewerID").isNotNull())
    t = F.timestamp_seconds("unixReviewTime")
    return r.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("asin").alias("distinct_products"),
        F.round(F.avg("overall"), 2).alias("avg_rating_given"),
        F.count_if(F.col("verified")).alias("verified_reviews"),
        F.min(t).alias("first_review"),
        F.max(t).alias("last_review"),
    )


_PRODUCTS = f"(SELECT asin, count(*) AS review_count, avg(overall) AS m FROM {RATED} GROUP BY asin)"

TOP_REVIEWED_SQL = f"""
SELECT asin, review_count, {rnd('m', 2)} AS avg_rating FROM {_PRODUCTS}
ORDER BY review_count DESC, asin LIMIT 1000
"""

TOP_RATED_SQL = f"""
SELECT * FROM (SELECT asin, review_count, {rnd('m', 2)} AS avg_rating FROM {_PRODUCTS}
               WHERE review_count >= 10)
ORDER BY avg_rating DESC, review_count DESC, asin LIMIT 1000
"""

WORST_RATED_SQL = f"""
SELECT * FROM (SELECT asin, review_count, {rnd('m', 2)} AS avg_rating FROM {_PRODUCTS}
               WHERE review_count >= 10)
ORDER BY avg_rating, review_count DESC, asin LIMIT 1000
"""

PRODUCT_SCORES_SQL = f"""
SELECT asin, m AS avg_score, review_count FROM {_PRODUCTS} ORDER BY avg_score DESC, asin
"""

TOP_REVIEWERS_SQL = f"""
SELECT reviewerID, count(*) AS review_count, {rnd('avg(overall)', 2)} AS avg_rating_given
FROM {RATED} GROUP BY reviewerID ORDER BY review_count DESC, reviewerID NULLS LAST LIMIT 1000
"""

HELPFUL_REVIEWS_SQL = f"""
SELECT asin, overall, v AS vote_count FROM (SELECT asin, overall, {VOTE} AS v FROM {RATED}
                                            WHERE vote IS NOT NULL)
WHERE v >= 5 ORDER BY vote_count DESC, asin, overall LIMIT 1000
"""

HELPFUL_REVIEWS_WITH_SEPARATORS_SQL = HELPFUL_REVIEWS_SQL.replace(
    "regexp_extract(vote,", "regexp_extract(replace(vote, ',', ''),"
)

REVIEWER_ACTIVITY_SUMMARY_SQL = f"""
SELECT reviewerID, count(*) AS review_count, count(DISTINCT asin) AS distinct_products,
       {rnd('avg(overall)', 2)} AS avg_rating_given,
       count(*) FILTER (WHERE verified) AS verified_reviews,
       min(to_timestamp(unixReviewTime)) AS first_review, max(to_timestamp(unixReviewTime)) AS last_review
FROM {RATED} WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""

TOP_RATED_SLICE_SQL = TOP_RATED_SQL.replace("LIMIT 1000", "LIMIT 100")
