"""Statistics per gaming platform, taken from the product catalog.

Reviews are first reduced to one row per (product, rating) or (product,
year); only those aggregated rows meet the catalog, so a very popular
product never drags its individual reviews through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.prepare import rated_reviews, with_calendar
from revlens.operators.ratings import QUARTILES, quantile_names
from revlens.operators.sqlcheck import RATED, rnd, year

# ASCII whitespace trimmed from platform names.
_BLANKS = " \t\n\x0b\x0c\r"


def product_platforms(meta: DataFrame) -> DataFrame:
    """One platform per listed product: trimmed, lower-cased, empty as NULL,
    the smallest value when a product is listed with several."""
    p = F.lower(F.trim(F.col("platform"), F.lit(_BLANKS)))
    return meta.select("asin", F.when(p != "", p).alias("platform")).groupBy("asin").agg(
        F.min("platform").alias("platform")
    )


def platform_statistics(reviews: DataFrame, meta: DataFrame, probs=QUARTILES) -> DataFrame:
    """Per platform (NULL for unlisted products): reviews, products, mean
    rating (2 places) and exact rating quartiles."""
    hist = rated_reviews(reviews).groupBy("asin", "overall").agg(F.count(F.lit(1)).alias("rows"))
    joined = hist.join(product_platforms(meta), "asin", "left")
    g = joined.groupBy("platform").agg(
        F.sum("rows").alias("review_count"),
        F.count_distinct("asin").alias("products"),
        F.round(F.sum(F.col("overall") * F.col("rows")) / F.sum("rows"), 2).alias("avg_rating"),
        F.percentile("overall", F.array(*[F.lit(float(p)) for p in probs]), F.col("rows")).alias("q"),
    )
    return g.select(
        "platform", "review_count", "products", "avg_rating",
        *[F.col("q")[i].alias(n) for i, n in enumerate(quantile_names(probs))],
    )


def platform_yearly_activity(reviews: DataFrame, meta: DataFrame) -> DataFrame:
    """Review count and mean rating per platform and UTC year."""
    timed = with_calendar(rated_reviews(reviews).where(F.col("unixReviewTime").isNotNull()))
    per = timed.groupBy("asin", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("overall").alias("total")
    )
    joined = per.join(product_platforms(meta), "asin", "left")
    return joined.groupBy("platform", "year").agg(
        F.sum("rows").alias("review_count"),
        F.round(F.sum("total") / F.sum("rows"), 2).alias("avg_rating"),
    )


_PLATFORMS = """
(SELECT asin, min(p) AS platform FROM (
   SELECT asin, nullif(lower(trim(platform, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS p
   FROM product_meta) GROUP BY asin)
"""

PLATFORM_STATISTICS_SQL = f"""
SELECT p.platform, count(*) AS review_count, count(DISTINCT r.asin) AS products,
       {rnd('avg(r.overall)', 2)} AS avg_rating, quantile_cont(r.overall, 0.25) AS q1,
       quantile_cont(r.overall, 0.5) AS median, quantile_cont(r.overall, 0.75) AS q3
FROM {RATED} r LEFT JOIN {_PLATFORMS} p USING (asin) GROUP BY p.platform
"""

PLATFORM_YEARLY_ACTIVITY_SQL = f"""
SELECT p.platform, {year('r.unixReviewTime')} AS year, count(*) AS review_count,
       {rnd('avg(r.overall)', 2)} AS avg_rating
FROM {RATED} r LEFT JOIN {_PLATFORMS} p USING (asin)
WHERE r.unixReviewTime IS NOT NULL GROUP BY 1, 2
"""
