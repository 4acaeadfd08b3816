"""Keeping the curated reviews table current.

The curated table holds the latest delivered version of each review and is
split by the UTC year (or month) of the review. A batch of landed reviews only
touches the periods its reviews fall in, so only those are merged and
rewritten; every other period of the new version is the previous
version's folder. Re-applying a batch publishes identical contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import utc_date
from revlens.operators.curate import merge_latest
from revlens.schema import REVIEWS
from revlens.sources.partitioned import PartitionedStore


GRANULARITY = {"month": "yyyy-MM", "year": "yyyy"}


def review_period(granularity: str = "month") -> F.Column:
    """UTC month (``yyyy-MM``) or year of the review time: the curated
    table's partition."""
    return F.date_format(utc_date("unixReviewTime"), GRANULARITY[granularity])


def upsert_curated_reviews(
    spark: SparkSession, incoming: DataFrame, store_root: str, granularity: str = "year"
) -> DataFrame:
    """Merges landed reviews into the curated table at ``store_root`` by review
    key and publishes the next version; returns the new version's rows.

    ``granularity`` ('year' or 'month') sets the partition size: years keep
    the folder count small (a batch of new reviews rewrites about one year
    of the table), months keep each rewrite smaller on very large tables at
    the cost of more folders. Keep one granularity per store."""
    store = PartitionedStore(store_root)
    latest = store.latest(spark)
    version, folders = latest if latest else (0, {})
    keyed = incoming.where(
        F.col("asin").isNotNull() & F.col("reviewerID").isNotNull() & F.col("unixReviewTime").isNotNull()
    ).select(*REVIEWS.names)
    periods = [r[0] for r in keyed.select(review_period(granularity)).distinct().collect()]
    current = store.read(spark, REVIEWS, partitions=periods) if folders else None
    merged = merge_latest(current, keyed)
    store.publish_partitions(merged, review_period(granularity), version + 1, folders, touched=periods)
    return store.read(spark, REVIEWS)
