"""Whether new reviewers keep writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import utc_date
from revlens.operators.prepare import rated_reviews
from revlens.operators.sqlcheck import RATED, year


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """How many of the reviewers who began in ``cohort_year`` wrote in each ``year``, and their share of the cohort.

    A reviewer's years are brought together from distinct (reviewer, year) pairs, so repeated reviews change nothing and a busy reviewer has one row a year."""
    dated = rated_reviews(reviews).where(F.col("reviewerID").isNotNull() & F.col("unixReviewTime").isNotNull())
    years = dated.select("reviewerID", F.year(utc_date("unixReviewTime")).alias("year")).distinct()
    own = years.groupBy("reviewerID").agg(F.min("year").alias("cohort_year"), F.collect_list("year").alias("years"))
    active = own.select("cohort_year", F.explode("years").alias("year")).groupBy("cohort_year", "year").agg(F.count(F.lit(1)).alias("active_reviewers"))
    # All of a cohort were active in its first year.
    sizes = active.where("year = cohort_year").select("cohort_year", F.col("active_reviewers").alias("cohort_size"))
    return active.join(sizes, "cohort_year").withColumn("retention", F.col("active_reviewers") / F.col("cohort_size"))


REVIEWER_RETENTION_SQL = f"""
WITH y AS (SELECT DISTINCT reviewerID, {year()} AS year FROM {RATED} WHERE reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL),
     c AS (SELECT reviewerID, min(year) AS cohort_year FROM y GROUP BY reviewerID),
     s AS (SELECT cohort_year, count(*) AS cohort_size FROM c GROUP BY cohort_year)
SELECT cohort_year, year, count(*) AS active_reviewers, cohort_size, count(*) / cohort_size AS retention
FROM y JOIN c USING (reviewerID) JOIN s USING (cohort_year) GROUP BY cohort_year, year, cohort_size
"""
