"""How reviewers and purchase verification shift ratings.

``reviewer_rating_bias`` finds habitually harsh or generous reviewers by
comparing each of their ratings with the rated product's mean;
``verified_rating_gap_by_product`` compares verified and unverified
purchases product by product, a common sign of review manipulation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.joins import HOT_ROWS, join_weighted
from revlens.operators.prepare import rated_reviews
from revlens.operators.sqlcheck import RATED, rnd


def reviewer_rating_bias(reviews: DataFrame, min_reviews: int = 1, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per known reviewer: reviews, mean rating given and ``rating_bias``, the
    mean of (rating - the product's mean rating), products' means taken over
    all rated reviews including the reviewer's own.

    Reviews are first summed per (reviewer, product); those pairs meet the
    per-product means through a skew-aware join, since a popular product
    pairs with very many reviewers.
    """
    r = rated_reviews(reviews)
    means = r.groupBy("asin").agg(
        F.avg("overall").alias("product_mean"), F.count(F.lit(1)).alias("product_reviews")
    )
    pairs = (
        r.where(F.col("reviewerID").isNotNull())
        .groupBy("reviewerID", "asin")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"))
    )
    joined = join_weighted(pairs, means, ["asin"], "product_reviews", hot_rows)
    per = joined.groupBy("reviewerID").agg(
        F.sum("n").alias("review_count"),
        F.round(F.sum("s") / F.sum("n"), 2).alias("avg_rating_given"),
        F.round(F.sum(F.col("s") - F.col("n") * F.col("product_mean")) / F.sum("n"), 4).alias("rating_bias"),
    )
    return per.where(F.col("review_count") >= min_reviews)


def verified_rating_gap_by_product(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Per product with at least ``min_reviews`` reviews: verified and
    unverified counts and mean ratings, and their difference (2 places;
    NULL when either group is empty). Unknown flags count in neither group."""
    r = rated_reviews(reviews)
    v, u = F.col("verified"), ~F.col("verified")
    g = r.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(v).alias("verified_reviews"),
        F.count_if(u).alias("unverified_reviews"),
        F.avg(F.when(v, F.col("overall"))).alias("mv"),
        F.avg(F.when(u, F.col("overall"))).alias("mu"),
    )
    return g.where(F.col("review_count") >= min_reviews).select(
        "asin",
        "review_count",
        "verified_reviews",
        "unverified_reviews",
        F.round("mv", 2).alias("avg_verified"),
        F.round("mu", 2).alias("avg_unverified"),
        F.round(F.col("mv") - F.col("mu"), 2).alias("rating_gap"),
    )


REVIEWER_RATING_BIAS_SQL = f"""
WITH r AS (SELECT *, avg(overall) OVER (PARTITION BY asin) AS m FROM {RATED})
SELECT reviewerID, count(*) AS review_count, {rnd('avg(overall)', 2)} AS avg_rating_given,
       {rnd('avg(overall - m)', 4)} AS rating_bias
FROM r WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""

VERIFIED_RATING_GAP_BY_PRODUCT_SQL = f"""
SELECT asin, count(*) AS review_count, count(*) FILTER (WHERE verified) AS verified_reviews,
       count(*) FILTER (WHERE NOT verified) AS unverified_reviews,
       {rnd('avg(overall) FILTER (WHERE verified)', 2)} AS avg_verified,
       {rnd('avg(overall) FILTER (WHERE NOT verified)', 2)} AS avg_unverified,
       {rnd('avg(overall) FILTER (WHERE verified) - avg(overall) FILTER (WHERE NOT verified)', 2)} AS rating_gap
FROM {RATED} GROUP BY asin HAVING count(*) >= 10
"""
