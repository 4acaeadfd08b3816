"""Curated reviews: the latest delivered version of every review.

A review is identified by (asin, reviewerID, unixReviewTime). Later
deliveries replace earlier ones; exact repeats collapse. Picking the
greatest struct per key is an ordinary aggregation that Spark combines in
each task before the shuffle, so a review delivered many times costs one
row per task, not one row per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.schema import REVIEWS

REVIEW_KEY = ["asin", "reviewerID", "unixReviewTime"]
# Order of preference among versions: latest landing first, then by content.
PREFERENCE = ["landed_at", "overall", "vote", "reviewText", "summary", "verified", "helpful"]


def latest_review_versions(reviews: DataFrame) -> DataFrame:
    """One row per review key (rows with a NULL key part are left out): the
    row with the latest ``landed_at``; among rows landed at the same instant,
    the greatest by (overall, vote, reviewText, summary, verified), NULL
    lowest, strings by code point."""
    keyed = reviews.where(
        F.col("asin").isNotNull() & F.col("reviewerID").isNotNull() & F.col("unixReviewTime").isNotNull()
    )
    best = keyed.groupBy(*REVIEW_KEY).agg(F.max(F.struct(*PREFERENCE)).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) if c in PREFERENCE else F.col(c) for c in REVIEWS.names])


def merge_latest(curated: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merges newly landed reviews into a curated table by key.

    The result depends only on the union of everything merged so far, so
    re-applying a batch, or applying batches in any split or order, gives
    the same table.
    """
    cols = REVIEWS.names
    both = incoming.select(*cols) if curated is None else curated.select(*cols).unionByName(incoming.select(*cols))
    return latest_review_versions(both)


LATEST_REVIEW_VERSIONS_SQL = """
SELECT asin, reviewerID, overall, unixReviewTime, verified, vote, reviewText, summary, helpful, landed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY asin, reviewerID, unixReviewTime
    ORDER BY landed_at DESC, overall DESC NULLS LAST, vote DESC NULLS LAST, reviewText DESC NULLS LAST,
             summary DESC NULLS LAST, verified DESC NULLS LAST, helpful DESC NULLS LAST) AS k
  FROM reviews WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL)
WHERE k = 1
"""
