"""Refreshing the product-name store.

1. List the reviewed products that have no name record at all, busiest
   first, for the lookup client to work through.
2. Merge the service responses landed since into the store and publish
   the result as the store's next version, in a new folder; the version
   being read is never written over.
3. Publish the named leaderboards from the new version.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators import enrich
from revlens.schema import NAME_RECORDS
from revlens.session import stored
from revlens.sources.lookups import read_name_records, write_name_records
from revlens.sources.reports import write_report
from revlens.sources.store import VersionedStore


@dataclass(frozen=True)
class RefreshRun:
    store_version: int
    store_path: str
    pending_path: str
    leaderboards_path: str


def seed_name_store(spark: SparkSession, records: DataFrame, store_root: str) -> None:
    """Publishes existing name records as version 0 of an empty store."""
    store = VersionedStore(store_root)
    if store.latest(spark) is None:
        store.publish(records.select(*NAME_RECORDS.names), 0)


def publish_named_ranking(ranked: DataFrame, store: DataFrame, responses: DataFrame, order: list[Column], path: str) -> DataFrame:
    """Names the products of a ranking, stores their name records as JSON at ``path`` for other services, and returns the ranking with the records
    read back, and with its ``rank`` by ``order``. Each product must come once."""
    ranked = stored(ranked, "ranking")
    names = enrich.with_product_names(ranked, enrich.names_of(ranked, store, responses))
    write_name_records(names.select(*enrich.RECORD_COLUMNS), path)
    records = read_name_records(ranked.sparkSession, path).select(*enrich.RECORD_COLUMNS)
    # A ranking is bounded, so one task can number it.
    numbered = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return numbered.join(records, "asin").select("rank", *ranked.columns, *enrich.RECORD_COLUMNS[1:])


def refresh_product_names(
    spark: SparkSession,
    reviews: DataFrame,
    responses: DataFrame,
    store_root: str,
    run_root: str,
    leaderboard_size: int = 5,
) -> RefreshRun:
    store = VersionedStore(store_root)
    latest = store.latest(spark)
    if latest is None:
        raise FileNotFoundError(f"no name store under {store_root}; seed it first")
    version, current_path = latest
    current = spark.read.schema(NAME_RECORDS).parquet(current_path)

    run = f"{run_root.rstrip('/')}/{uuid.uuid4().hex}"
    pending_path = f"{run}/pending_lookups"
    pending = enrich.pending_lookups(reviews, current)
    pending.orderBy("review_count", ascending=False).write.mode("errorifexists").parquet(pending_path)

    new_path = store.publish(enrich.merge_lookups(current, responses), version + 1)
    new_store = spark.read.schema(NAME_RECORDS).parquet(new_path)

    boards_path = f"{run}/named_leaderboards"
    boards = enrich.named_leaderboards(reviews, new_store, limit=leaderboard_size).orderBy("board", "rank")
    write_report(boards, boards_path, single_file=True)
    return RefreshRun(version + 1, new_path, pending_path, boards_path)
