"""Whole-table and per-value rating statistics.

All of these are single aggregations: Spark computes partial aggregates in
every task and shuffles only one small row per group and task, so a product
or rating value holding a large share of the rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import parse_vote
from revlens.operators.ingest import INGEST_REVIEW_LINES_SQL
from revlens.operators.prepare import rated_reviews
from revlens.operators.sqlcheck import RATED, VOTE, rnd

QUARTILES = (0.25, 0.5, 0.75)


def quantile_names(probs: tuple[float, ...]) -> list[str]:
    """Column names for quantiles: q1, median, q3 for the quartiles, else q_<p>."""
    if tuple(probs) == QUARTILES:
        return ["q1", "median", "q3"]
    return [f"q_{str(p).replace('.', '_')}" for p in probs]


def global_statistics(
    reviews: DataFrame, products: DataFrame | None = None, reviewers: DataFrame | None = None
) -> DataFrame:
    """One row: rating mean, sample deviation and variance (4 places), range,
    row count and exact distinct product and reviewer counts.

    ``products`` (one row per product) and ``reviewers`` (one row per
    reviewer id, NULL included) may be passed when already computed, e.g.
    by a report job; the distinct counts are then read from them instead of
    being counted again.
    """
    r = rated_reviews(reviews)
    moments = [
        F.round(F.avg("overall"), 4).alias("mean_rating"),
        F.round(F.stddev_samp("overall"), 4).alias("std_rating"),
        F.round(F.var_samp("overall"), 4).alias("variance_rating"),
        F.min("overall").alias("min_rating"),
        F.max("overall").alias("max_rating"),
        F.count(F.lit(1)).alias("total_reviews"),
    ]
    if products is None or reviewers is None:
        return r.agg(
            *moments,
            F.count_distinct("asin").alias("unique_products"),
            F.count_distinct("reviewerID").alias("unique_reviewers"),
        )
    n_products = products.agg(F.count(F.lit(1))).scalar()
    n_reviewers = reviewers.agg(F.count("reviewerID")).scalar()
    return r.agg(*moments).select(
        "*", n_products.alias("unique_products"), n_reviewers.alias("unique_reviewers")
    )


def rating_distribution(reviews: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Count and percentage (2 places) of each rating value, ascending.

    ``cube`` may carry a precomputed calendar cube (rows per rating and
    calendar keys), from which the counts are then read.
    """
    if cube is not None:
        counts = cube.groupBy("overall").agg(F.sum("n").alias("count"))
    else:
        counts = rated_reviews(reviews).groupBy("overall").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()  # of a few rows, which Spark reuses
    return counts.select(
        "overall", "count", F.round(F.col("count") / total * 100, 2).alias("percentage")
    ).orderBy("overall")


def refreshed_scores(reviews: DataFrame) -> DataFrame:
    """Every product's review count and unrounded mean, how many of its reviews are ``new``, a boolean column, and the mean without those."""
    new, rating = F.col("new"), F.col("overall")
    totals = rated_reviews(reviews).groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum(rating).alias("total"),
        F.count_if(new).alias("new_reviews"),
        F.sum(F.when(~new, rating)).alias("old_total"),
    )
    old = F.col("review_count") - F.col("new_reviews")
    return totals.select(
        "asin",
        "review_count",
        (F.col("total") / F.col("review_count")).alias("avg_score"),
        "new_reviews",
        F.when(old > 0, F.col("old_total") / old).alias("previous_score"),
    )


def verified_statistics(reviews: DataFrame) -> DataFrame:
    """Count, mean and sample deviation (2 places) per verified flag, NULL included."""
    return (
        rated_reviews(reviews)
        .groupBy("verified")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.round(F.avg("overall"), 2).alias("avg_rating"),
            F.round(F.stddev_samp("overall"), 2).alias("std_rating"),
        )
    )


def rating_shape(reviews: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact median, population skewness and excess kurtosis of the ratings,
    for the whole table or per group of the ``by`` columns.

    The exact median keeps one counter per distinct rating value, so it is
    cheap however many rows there are.
    """
    r = rated_reviews(reviews)
    stats = (
        F.count(F.lit(1)).alias("review_count"),
        F.median("overall").alias("median_rating"),
        F.skewness("overall").alias("skewness"),
        F.kurtosis("overall").alias("kurtosis"),
    )
    return r.groupBy(*by).agg(*stats) if by else r.agg(*stats)


def rating_quantiles(
    reviews: DataFrame, probs: tuple[float, ...] = QUARTILES, by: list[str] | None = None
) -> DataFrame:
    """Exact, linearly interpolated quantiles of the ratings, one row per p
    (per group of the ``by`` columns, if given)."""
    r = rated_reviews(reviews)
    q = F.percentile("overall", F.array(*[F.lit(float(p)) for p in probs])).alias("q")
    grouped = r.groupBy(*by).agg(q) if by else r.agg(q)
    return grouped.select(
        *(by or []),
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                F.coalesce(F.col("q"), F.array(*[F.lit(None).cast("double") for _ in probs])).alias(
                    "quantile"
                ),
            )
        ),
    )


def helpful_votes_by_rating(reviews: DataFrame) -> DataFrame:
    """Per rating value: rows, rows with a readable vote, vote total and mean."""
    r = rated_reviews(reviews).withColumn("vote_count", parse_vote("vote"))
    g = r.groupBy("overall").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("vote_count").alias("voted_reviews"),
        F.coalesce(F.sum("vote_count"), F.lit(0)).cast("bigint").alias("total_votes"),
    )
    return g.withColumn(
        "avg_votes",
        F.when(F.col("voted_reviews") > 0, F.round(F.col("total_votes") / F.col("voted_reviews"), 2)),
    )


def product_rating_histogram(reviews: DataFrame) -> DataFrame:
    """Per product, the number of reviews at each star value 1-5 and the rest."""
    r = rated_reviews(reviews)
    stars = {
        f"stars_{s}": F.count_if(F.col("overall") == float(s)).alias(f"stars_{s}") for s in range(1, 6)
    }
    return r.groupBy("asin").agg(
        *stars.values(),
        F.count_if(~F.col("overall").isin([1.0, 2.0, 3.0, 4.0, 5.0])).alias("other_ratings"),
        F.count(F.lit(1)).alias("review_count"),
    )


def approx_distinct_counts(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct products and reviewers.

    ``rsd`` is the relative standard deviation; 0.01 keeps three standard
    deviations within 3% with about 12 KB of registers per group, whatever
    the row count.
    """
    r = rated_reviews(reviews)
    return r.agg(
        F.approx_count_distinct("asin", rsd).cast("double").alias("approx_unique_products"),
        F.approx_count_distinct("reviewerID", rsd).cast("double").alias("approx_unique_reviewers"),
    )


GLOBAL_STATISTICS_SQL = f"""
SELECT {rnd('avg(overall)', 4)} AS mean_rating,
       {rnd('stddev_samp(overall)', 4)} AS std_rating,
       {rnd('var_samp(overall)', 4)} AS variance_rating,
       min(overall) AS min_rating, max(overall) AS max_rating,
       count(*) AS total_reviews, count(DISTINCT asin) AS unique_products,
       count(DISTINCT reviewerID) AS unique_reviewers
FROM {RATED}
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT overall, count(*) AS count,
       {rnd('count(*) / (SELECT count(*) FROM ' + RATED + ') * 100', 2)} AS percentage
FROM {RATED} GROUP BY overall ORDER BY overall
"""

VERIFIED_STATISTICS_SQL = f"""
SELECT verified, count(*) AS review_count, {rnd('avg(overall)', 2)} AS avg_rating,
       {rnd('stddev_samp(overall)', 2)} AS std_rating
FROM {RATED} GROUP BY verified
"""

RATING_SHAPE_SQL = f"""
SELECT count(*) AS review_count, quantile_cont(overall, 0.5) AS median_rating,
       CASE WHEN var_pop(overall) > 0
            THEN avg(power(overall - m, 3)) / power(var_pop(overall), 1.5) END AS skewness,
       CASE WHEN var_pop(overall) > 0
            THEN avg(power(overall - m, 4)) / power(var_pop(overall), 2) - 3 END AS kurtosis
FROM (SELECT overall, avg(overall) OVER () AS m FROM {RATED})
"""

RATING_QUANTILES_SQL = f"""
SELECT unnest([0.25, 0.5, 0.75]::DOUBLE[]) AS p,
       unnest(coalesce(quantile_cont(overall, [0.25, 0.5, 0.75]), [NULL, NULL, NULL]::DOUBLE[])) AS quantile
FROM {RATED}
"""

HELPFUL_VOTES_BY_RATING_SQL = f"""
SELECT overall, count(*) AS review_count, count(v) AS voted_reviews,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS total_votes,
       CASE WHEN count(v) > 0 THEN {rnd('coalesce(sum(v), 0) / count(v)', 2)} END AS avg_votes
FROM (SELECT overall, {VOTE} AS v FROM {RATED}) GROUP BY overall
"""

PRODUCT_RATING_HISTOGRAM_SQL = f"""
SELECT asin,
       count(*) FILTER (WHERE overall = 1) AS stars_1, count(*) FILTER (WHERE overall = 2) AS stars_2,
       count(*) FILTER (WHERE overall = 3) AS stars_3, count(*) FILTER (WHERE overall = 4) AS stars_4,
       count(*) FILTER (WHERE overall = 5) AS stars_5,
       count(*) FILTER (WHERE overall NOT IN (1, 2, 3, 4, 5)) AS other_ratings,
       count(*) AS review_count
FROM {RATED} GROUP BY asin
"""

JSON_DELIVERY_SCORES_SQL = f"""
SELECT asin, count(*) AS review_count, avg(overall) AS avg_score, count(*) FILTER (WHERE new) AS new_reviews,
       avg(overall) FILTER (WHERE NOT new) AS previous_score
FROM (SELECT asin, overall, false AS new FROM reviews
      UNION ALL SELECT asin, overall, true FROM ({INGEST_REVIEW_LINES_SQL}))
WHERE asin IS NOT NULL AND overall IS NOT NULL GROUP BY asin
"""
