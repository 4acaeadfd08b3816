"""Running aggregates over landing reviews, published after every batch.

Each job is a stateful Structured Streaming aggregation: Spark keeps the
running counts and sums in its checkpointed state store, so a stop and a
restart neither lose nor double-count a row. After every micro-batch the
whole result table (output mode ``complete``) is published as a new
version of a store; the version number is the batch number, so replaying a
batch after a crash republishes identical contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import utc_date
from revlens.operators.prepare import rated_reviews
from revlens.operators.quality import LATE_SECONDS, late_landing
from revlens.sources.store import VersionedStore
from revlens.streaming.sources import run_to_end


def _publish_each_batch(agg: DataFrame, store: VersionedStore, checkpoint: str, available_now: bool):
    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish(batch, batch_id + 1)

    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_product_scores(
    reviews: DataFrame, store_root: str, checkpoint: str, available_now: bool = True
):
    """Keeps every product's review count and rating sum current."""
    agg = rated_reviews(reviews).groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"), F.sum("overall").alias("rating_sum")
    )
    q = _publish_each_batch(agg, VersionedStore(store_root), checkpoint, available_now)
    if available_now:
        run_to_end(q)
    return q


def product_scores_view(spark: SparkSession, store_root: str) -> DataFrame:
    """The latest published scores: unrounded mean and count per product."""
    s = VersionedStore(store_root).read(spark)
    return s.select("asin", (F.col("rating_sum") / F.col("review_count")).alias("avg_score"), "review_count")


def run_rating_distribution(
    reviews: DataFrame, store_root: str, checkpoint: str, available_now: bool = True
):
    """Keeps the number of reviews per rating value current."""
    agg = rated_reviews(reviews).groupBy("overall").agg(F.count(F.lit(1)).alias("count"))
    q = _publish_each_batch(agg, VersionedStore(store_root), checkpoint, available_now)
    if available_now:
        run_to_end(q)
    return q


def rating_distribution_view(spark: SparkSession, store_root: str) -> DataFrame:
    """The latest published distribution with percentages (2 places)."""
    s = VersionedStore(store_root).read(spark)
    total = s.agg(F.sum("count")).scalar()
    return s.select("overall", "count", F.round(F.col("count") / total * 100, 2).alias("percentage")).orderBy(
        "overall"
    )


def run_daily_activity(
    reviews: DataFrame,
    store_root: str,
    late_root: str,
    checkpoint: str,
    available_now: bool = True,
    late_seconds: int = LATE_SECONDS,
):
    """Keeps per-day counts and rating sums of on-time reviews current and
    counts late ones (landed more than ``late_seconds`` after the review
    time) apart; late rows go, with their landing delay, to a side table
    written by a file sink, which records every committed file exactly once.
    """
    timed = rated_reviews(reviews).where(F.col("unixReviewTime").isNotNull())
    flagged = timed.withColumns(
        {
            "day": utc_date("unixReviewTime"),
            "late": late_landing(F.col("landed_at"), F.col("unixReviewTime"), late_seconds),
        }
    )
    agg = flagged.groupBy("day").agg(
        F.count_if(~F.col("late")).alias("review_count"),
        F.sum(F.when(~F.col("late"), F.col("overall"))).alias("rating_sum"),
        F.count_if("late").alias("late_reviews"),
    )
    late_rows = flagged.where("late").select(
        "asin",
        "reviewerID",
        "overall",
        "unixReviewTime",
        "landed_at",
        "day",
        (F.unix_micros("landed_at") / 1_000_000 - F.col("unixReviewTime")).alias("landing_delay_seconds"),
    )
    side = (
        late_rows.writeStream.format("parquet")
        .option("path", late_root)
        .option("checkpointLocation", f"{checkpoint}/late")
    )
    side = side.trigger(availableNow=True) if available_now else side.trigger(processingTime="1 minute")
    side_q = side.start()
    main_q = _publish_each_batch(agg, VersionedStore(store_root), f"{checkpoint}/days", available_now)
    if available_now:
        run_to_end(side_q)
        run_to_end(main_q)
    return main_q, side_q


def daily_activity_view(spark: SparkSession, store_root: str) -> DataFrame:
    """The latest published daily activity."""
    s = VersionedStore(store_root).read(spark)
    return s.select(
        "day",
        "review_count",
        F.when(F.col("review_count") > 0, F.round(F.col("rating_sum") / F.col("review_count"), 2)).alias(
            "avg_rating"
        ),
        "late_reviews",
    ).orderBy("day")



STREAMING_DAILY_ACTIVITY_SQL = """
SELECT CAST(make_timestamp(unixReviewTime * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE NOT late) AS review_count,
       CASE WHEN count(*) FILTER (WHERE NOT late) > 0
            THEN CAST(round(CAST(CAST(avg(overall) FILTER (WHERE NOT late) AS VARCHAR) AS DECIMAL(38,20)), 2)
                      AS DOUBLE) END AS avg_rating,
       count(*) FILTER (WHERE late) AS late_reviews
FROM (SELECT *, epoch_us(landed_at) - unixReviewTime * 1000000 > 259200000000 AS late
      FROM reviews WHERE asin IS NOT NULL AND overall IS NOT NULL AND unixReviewTime IS NOT NULL)
GROUP BY 1 ORDER BY 1
"""
