"""Streaming jobs: several batches, a stop and a restart give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.operators import enrich, rankings, ratings
from revlens.plans import jobs
from revlens.plans import ingest as ingest_plan
from revlens.schema import LOOKUP_RESPONSES, REVIEW_LINES, REVIEWS
from revlens.session import fresh_dir
from revlens.sources.partitioned import PartitionedStore
from revlens.sources.store import VersionedStore
from revlens.sources.tables import read_table
from revlens.streaming import aggregates, names, sources
from revlens.streaming import ingest as stream_ingest
from tests.conftest import same_rows


def land_in_parts(df, order_col, landing, parts=4):
    """Writes ``df`` as ``parts`` files in ``order_col`` order; returns their folders."""
    w = Window.orderBy(order_col)
    numbered = df.withColumn("_part", F.ntile(parts).over(w))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(landing, f"part{p}")
        numbered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def staged(spark, schema, paths, landing):
    """A stream over the given landed folders (each moved in as it arrives)."""
    for p in paths:
        for f in os.listdir(p.removeprefix("file:")):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))
    return sources.stream_files(spark, schema, landing, "*.parquet", max_files_per_trigger=1)


@pytest.fixture()
def area(spark):
    root = fresh_dir(spark, "test-stream").removeprefix("file:")
    os.makedirs(f"{root}/staging")
    os.makedirs(f"{root}/landing")
    return root


def test_product_scores_survive_stop_and_restart(spark, odd, area):
    reviews = read_table(spark, odd, "reviews")
    parts = land_in_parts(reviews, "landed_at", f"{area}/staging")
    store, ckpt = f"{area}/store", f"{area}/ckpt"
    aggregates.run_product_scores(staged(spark, REVIEWS, parts[:2], f"{area}/landing"), store, ckpt)
    first = VersionedStore(store).latest(spark)[0]
    assert first == 2
    aggregates.run_product_scores(staged(spark, REVIEWS, parts[2:], f"{area}/landing"), store, ckpt)
    assert VersionedStore(store).latest(spark)[0] == 4
    # A restart with nothing new publishes nothing and changes nothing.
    aggregates.run_product_scores(staged(spark, REVIEWS, [], f"{area}/landing"), store, ckpt)
    assert VersionedStore(store).latest(spark)[0] == 4
    same_rows(
        aggregates.product_scores_view(spark, store).collect(),
        rankings.product_scores(reviews).collect(),
    )


def test_rating_distribution_streamed_in_parts(spark, odd, area):
    reviews = read_table(spark, odd, "reviews")
    parts = land_in_parts(reviews, "landed_at", f"{area}/staging", parts=3)
    store, ckpt = f"{area}/store", f"{area}/ckpt"
    aggregates.run_rating_distribution(staged(spark, REVIEWS, parts, f"{area}/landing"), store, ckpt)
    same_rows(
        aggregates.rating_distribution_view(spark, store).collect(),
        ratings.rating_distribution(reviews).collect(),
        ordered=True,
    )


def test_daily_activity_keeps_late_rows_apart(spark, odd, area):
    reviews = read_table(spark, odd, "reviews")
    parts = land_in_parts(reviews, "landed_at", f"{area}/staging", parts=3)
    store, late, ckpt = f"{area}/store", f"{area}/late", f"{area}/ckpt"
    aggregates.run_daily_activity(staged(spark, REVIEWS, parts[:1], f"{area}/landing"), store, late, ckpt)
    aggregates.run_daily_activity(staged(spark, REVIEWS, parts[1:], f"{area}/landing"), store, late, ckpt)
    days = aggregates.daily_activity_view(spark, store)
    late_rows = spark.read.parquet(late)
    assert days.agg(F.sum("late_reviews")).first()[0] == late_rows.count()
    assert late_rows.where(F.col("landing_delay_seconds") <= 3 * 86400).count() == 0
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW reviews AS SELECT * FROM read_parquet('{odd}/reviews.parquet')")
    same_rows(days.collect(), con.execute(aggregates.STREAMING_DAILY_ACTIVITY_SQL).fetchall(), ordered=True)


def test_incremental_ingest_resumes_without_repeats(spark, odd, area):
    lines = read_table(spark, odd, "review_lines")
    parts = land_in_parts(lines, "file_name", f"{area}/staging")
    root = f"{area}/ingest"
    stream_ingest.run_incremental_ingest(staged(spark, REVIEW_LINES, parts[:2], f"{area}/landing"), root)
    tables, _ = stream_ingest.run_incremental_ingest(
        staged(spark, REVIEW_LINES, parts[2:], f"{area}/landing"), root
    )
    got = tables.reviews(spark)
    assert got.count() == got.select("file_name", "line_no").distinct().count()
    batch = ingest_plan.ingest_review_lines(spark, lines, f"{area}/batch")
    same_rows(got.collect(), batch.reviews(spark).collect())
    same_rows(tables.quarantine(spark).collect(), batch.quarantine(spark).collect())
    same_rows(tables.audit(spark).collect(), batch.audit(spark).collect())


def test_name_store_stream_equals_merge(spark, odd, area):
    responses = read_table(spark, odd, "lookup_responses")
    cache = read_table(spark, odd, "name_cache")
    parts = land_in_parts(responses, "requested_at", f"{area}/staging", parts=3)
    store, ckpt = f"{area}/store", f"{area}/ckpt"
    names.run_name_store(spark, cache, staged(spark, LOOKUP_RESPONSES, parts[:1], f"{area}/landing"), store, ckpt)
    names.run_name_store(spark, cache, staged(spark, LOOKUP_RESPONSES, parts[1:], f"{area}/landing"), store, ckpt)
    same_rows(
        names.name_store_view(spark, store).collect(),
        enrich.merge_lookups(cache, responses).collect(),
    )


def test_a_batch_writes_only_its_parts_and_can_be_replayed(spark, odd, area):
    responses = read_table(spark, odd, "lookup_responses")
    cache = read_table(spark, odd, "name_cache")
    store, part = PartitionedStore(f"{area}/store"), names.store_part(names.PARTS)
    store.publish_partitions(names.initial_store(cache), part, 0, {})
    product = responses.orderBy("asin").first()["asin"]
    batch = responses.where(F.col("asin") == product)
    rows = []
    for _ in range(2):
        names.merge_batch_into_store(spark, store, batch, 0)
        rows.append(names.name_store_view(spark, store.root).collect())
    same_rows(*rows)
    same_rows(rows[0], enrich.merge_lookups(cache, batch).collect())
    (_, before), (version, after) = store.latest(spark, 0), store.latest(spark)
    changed = {p for p in after if after[p] != before.get(p)}
    assert version == 1 and changed == {batch.select(part).first()[0]}


@pytest.mark.parametrize(
    "job", ["streaming_product_scores", "streaming_rating_distribution", "streaming_daily_activity", "incremental_review_ingest", "streaming_name_cache_upsert"]
)
def test_streams_read_tables_of_several_files(spark, odd, area, job):
    for name in ("reviews", "review_lines", "lookup_responses", "name_cache"):
        read_table(spark, odd, name).repartition(3).write.parquet(f"{area}/{name}.parquet")
    same_rows(getattr(jobs, job)(spark, area).collect(), getattr(jobs, job)(spark, odd).collect())
