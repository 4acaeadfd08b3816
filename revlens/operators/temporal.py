"""Activity over the UTC calendar: per year, month, weekday and year-month.

Calendar keys come from ``unixReviewTime`` read as epoch seconds in UTC,
whatever the session time zone. Rows without a time are left out of the
year and month reports and form their own NULL group in the weekday report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.operators.prepare import rated_reviews, with_calendar
from revlens.operators.ratings import QUARTILES, quantile_names
from revlens.operators.sqlcheck import RATED, month, rnd, weekday, year


def _count_and_mean(*extra):
    return (
        F.count(F.lit(1)).alias("review_count"),
        F.round(F.avg("overall"), 2).alias("avg_rating"),
        *extra,
    )


def _timed(reviews: DataFrame) -> DataFrame:
    return with_calendar(rated_reviews(reviews).where(F.col("unixReviewTime").isNotNull()))


def calendar_cube(reviews: DataFrame) -> DataFrame:
    """Rows and rating sum per (rating, year, month, weekday).

    A tiny table (at most distinct ratings x days of the calendar) from
    which the distribution and the year, month and weekday reports can all
    be read, so a report job passes over the reviews once for all four.
    Calendar keys are NULL for rows without a time.
    """
    r = with_calendar(rated_reviews(reviews))
    return r.groupBy("overall", "year", "month", "day_of_week").agg(
        F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s")
    )


def _from_cube(cube: DataFrame, key: str) -> DataFrame:
    return cube.groupBy(key).agg(
        F.sum("n").alias("review_count"), F.round(F.sum("s") / F.sum("n"), 2).alias("avg_rating")
    )


def yearly_activity(reviews: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Review count and mean rating (2 places) per UTC year, ascending."""
    if cube is not None:
        return _from_cube(cube.where(F.col("year").isNotNull()), "year").orderBy("year")
    return _timed(reviews).groupBy("year").agg(*_count_and_mean()).orderBy("year")


def monthly_activity(reviews: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Review count and mean rating per month number, all years pooled."""
    if cube is not None:
        return _from_cube(cube.where(F.col("month").isNotNull()), "month").orderBy("month")
    return _timed(reviews).groupBy("month").agg(*_count_and_mean()).orderBy("month")


def weekday_activity(reviews: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Review count and mean rating per weekday (1 Sunday); untimed rows form a
    NULL group that sorts first."""
    if cube is not None:
        return _from_cube(cube, "day_of_week").orderBy(F.asc_nulls_first("day_of_week"))
    r = with_calendar(rated_reviews(reviews))
    return r.groupBy("day_of_week").agg(*_count_and_mean()).orderBy(F.asc_nulls_first("day_of_week"))


def year_month_activity(reviews: DataFrame) -> DataFrame:
    """Review count and mean rating per calendar month of each year."""
    return _timed(reviews).groupBy("year", "month").agg(*_count_and_mean()).orderBy("year", "month")


def verified_share_by_year(reviews: DataFrame) -> DataFrame:
    """Per year, reviews split by verified flag and the verified share (4 places)."""
    g = _timed(reviews).groupBy("year").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("verified")).alias("verified_reviews"),
        F.count_if(~F.col("verified")).alias("unverified_reviews"),
        F.count_if(F.col("verified").isNull()).alias("unknown_reviews"),
    )
    return g.withColumn(
        "verified_share", F.round(F.col("verified_reviews") / F.col("review_count"), 4)
    ).orderBy("year")


def rating_quantiles_by_year(reviews: DataFrame, probs: tuple[float, ...] = QUARTILES) -> DataFrame:
    """Per year, the review count and exact interpolated rating quartiles."""
    q = _timed(reviews).groupBy("year").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.percentile("overall", F.array(*[F.lit(float(p)) for p in probs])).alias("q"),
    )
    return q.select(
        "year", "review_count", *[F.col("q")[i].alias(n) for i, n in enumerate(quantile_names(probs))]
    ).orderBy("year")


def approx_unique_reviewers_by_year(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year, the exact review count and a HyperLogLog++ reviewer estimate."""
    return (
        _timed(reviews)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.approx_count_distinct("reviewerID", rsd).cast("double").alias("approx_unique_reviewers"),
        )
        .orderBy("year")
    )


def product_yearly_trend(reviews: DataFrame) -> DataFrame:
    """Review count and mean rating per product and year."""
    return _timed(reviews).groupBy("asin", "year").agg(*_count_and_mean())


def top_products_by_year(reviews: DataFrame, per_year: int = 10) -> DataFrame:
    """The most reviewed products of each year, ranked by count then id.

    ``row_number() <= k`` lets Spark cut each partition to its top k per year
    before the shuffle (a partial window group limit), so only k rows per
    year and task cross the network, however many products a year has.
    """
    per = product_yearly_trend(reviews)
    w = Window.partitionBy("year").orderBy(F.desc("review_count"), F.asc("asin"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_year)
    return ranked.select("year", "rank", "asin", "review_count", "avg_rating")


def product_monthly_trend(reviews: DataFrame, months: int = 3) -> DataFrame:
    """Per product and calendar month with reviews: count, mean rating and the
    mean over the last ``months`` calendar months (this one included; months
    without reviews add nothing), all to 2 places.

    Reviews are first reduced to one row per product and month; the rolling
    window then runs over those rows, so a product's window partition holds
    at most one row per month of history however many reviews it has.
    """
    per = _timed(reviews).groupBy("asin", "year", "month").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("overall").alias("rating_sum")
    )
    idx = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy("asin").orderBy(idx).rangeBetween(-(months - 1), 0)
    return per.select(
        "asin",
        "year",
        "month",
        "review_count",
        F.round(F.col("rating_sum") / F.col("review_count"), 2).alias("avg_rating"),
        F.round(F.sum("rating_sum").over(w) / F.sum("review_count").over(w), 2).alias("rolling_avg_rating"),
    )


_TIMED = f"(SELECT * FROM {RATED} WHERE unixReviewTime IS NOT NULL)"

YEARLY_ACTIVITY_SQL = f"""
SELECT {year()} AS year, count(*) AS review_count, {rnd('avg(overall)', 2)} AS avg_rating
FROM {_TIMED} GROUP BY 1 ORDER BY 1
"""

MONTHLY_ACTIVITY_SQL = f"""
SELECT {month()} AS month, count(*) AS review_count, {rnd('avg(overall)', 2)} AS avg_rating
FROM {_TIMED} GROUP BY 1 ORDER BY 1
"""

WEEKDAY_ACTIVITY_SQL = f"""
SELECT {weekday()} AS day_of_week, count(*) AS review_count, {rnd('avg(overall)', 2)} AS avg_rating
FROM {RATED} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

YEAR_MONTH_ACTIVITY_SQL = f"""
SELECT {year()} AS year, {month()} AS month, count(*) AS review_count,
       {rnd('avg(overall)', 2)} AS avg_rating
FROM {_TIMED} GROUP BY 1, 2 ORDER BY 1, 2
"""

VERIFIED_SHARE_BY_YEAR_SQL = f"""
SELECT {year()} AS year, count(*) AS review_count,
       count(*) FILTER (WHERE verified) AS verified_reviews,
       count(*) FILTER (WHERE NOT verified) AS unverified_reviews,
       count(*) FILTER (WHERE verified IS NULL) AS unknown_reviews,
       {rnd('count(*) FILTER (WHERE verified) / count(*)', 4)} AS verified_share
FROM {_TIMED} GROUP BY 1 ORDER BY 1
"""

RATING_QUANTILES_BY_YEAR_SQL = f"""
SELECT {year()} AS year, count(*) AS review_count, quantile_cont(overall, 0.25) AS q1,
       quantile_cont(overall, 0.5) AS median, quantile_cont(overall, 0.75) AS q3
FROM {_TIMED} GROUP BY 1 ORDER BY 1
"""

PRODUCT_YEARLY_TREND_SQL = f"""
SELECT asin, {year()} AS year, count(*) AS review_count, {rnd('avg(overall)', 2)} AS avg_rating
FROM {_TIMED} GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, asin, review_count, avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY review_count DESC, asin) AS rank
  FROM ({PRODUCT_YEARLY_TREND_SQL})
) WHERE rank <= 10
"""

PRODUCT_MONTHLY_TREND_SQL = f"""
SELECT asin, year, month, review_count, {rnd('s / review_count', 2)} AS avg_rating,
       {rnd('sum(s) OVER w / sum(review_count) OVER w', 2)} AS rolling_avg_rating
FROM (SELECT asin, {year()} AS year, {month()} AS month, count(*) AS review_count, sum(overall) AS s
      FROM {_TIMED} GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY asin ORDER BY year * 12 + month - 1 RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
