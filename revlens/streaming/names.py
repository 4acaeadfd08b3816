"""Keeping the product-name store current as service responses stream in.

The store is a versioned table, split by product into parts, that also remembers, per product, which
response its record came from. Every micro-batch of responses is merged
into the version left by the previous batch and published as the next
version, numbered by the batch. A batch replayed after a crash therefore
starts again from the same version and republishes the same contents, and
a response never overrides a record that came from a later response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from revlens.operators import enrich
from revlens.schema import NAME_RECORDS
from revlens.sources.partitioned import PartitionedStore
from revlens.streaming.sources import run_to_end

STORE = StructType(
    [
        *NAME_RECORDS.fields,
        StructField("from_response", BooleanType()),
        StructField("source_requested_at", TimestampType()),
        StructField("source_request_id", LongType()),
    ]
)
#: Into how many parts the store is split.
PARTS = 32
RECORD = NAME_RECORDS.names


def initial_store(names: DataFrame) -> DataFrame:
    """The store's first version: the latest stored record of each product."""
    return enrich.latest_cached(names).select(
        *RECORD,
        F.lit(False).alias("from_response"),
        F.lit(None).cast("timestamp").alias("source_requested_at"),
        F.lit(None).cast("bigint").alias("source_request_id"),
    )


def merge_responses(current: DataFrame, responses: DataFrame) -> DataFrame:
    """One record per product: a record from a response beats a stored one,
    and among responses the later (requested_at, request_id) wins."""
    fresh = enrich.latest_parsed(responses).select(
        *RECORD,
        F.lit(True).alias("from_response"),
        F.col("fetched_at").alias("source_requested_at"),
        F.col("request_id").alias("source_request_id"),
    )
    both = current.unionByName(fresh)
    order = ["from_response", "source_requested_at", "source_request_id", "status", "product_name", "url",
             "fetched_at"]
    best = both.groupBy("asin").agg(F.max(F.struct(*order)).alias("r"))
    return best.select("asin", *[F.col(f"r.{c}").alias(c) for c in order]).select(*STORE.names)


def store_part(parts: int) -> Column:
    """The part of the store that keeps a product."""
    return F.pmod(F.hash("asin"), F.lit(parts)).cast("string")


def merge_batch_into_store(spark: SparkSession, store: PartitionedStore, batch: DataFrame, batch_id: int, parts: int = PARTS) -> None:
    """Merges one micro-batch of responses into the version the previous batch
    left (``batch_id``) and publishes the result as version ``batch_id + 1``.

    Only the parts that keep the batch's products are read and written; the
    new version takes all others from the one before. A replay of the same
    batch reads the same version and writes the same contents again, so a
    crash between publishing and committing the batch changes nothing.
    """
    before = store.latest(spark, batch_id)
    if before is None:
        raise RuntimeError(f"version {batch_id} of {store.root} is missing")
    touched = [r[0] for r in batch.select(store_part(parts)).distinct().collect()]  # at most ``parts`` rows
    current = store.read(spark, STORE, partitions=touched, version=batch_id)
    store.publish_partitions(merge_responses(current, batch), store_part(parts), batch_id + 1, before[1], touched=touched)


def run_name_store(
    spark: SparkSession,
    names: DataFrame,
    responses: DataFrame,
    store_root: str,
    checkpoint: str,
    available_now: bool = True,
    parts: int = PARTS,
):
    """Seeds the store from ``names`` (version 0) on first use, then merges
    each micro-batch of the ``responses`` stream into it. Keep one number of
    ``parts`` for each store; more of them make the rewrites of small batches smaller."""
    store = PartitionedStore(store_root)
    if store.latest(spark, 0) is None:
        store.publish_partitions(initial_store(names), store_part(parts), 0, {})

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch_into_store(spark, store, batch, batch_id, parts)

    writer = responses.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        run_to_end(q)
    return q


def name_store_view(spark: SparkSession, store_root: str) -> DataFrame:
    """The current product-name records."""
    return PartitionedStore(store_root).read(spark, STORE).select(*RECORD)
