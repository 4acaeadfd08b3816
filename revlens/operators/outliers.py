"""Reviews whose rating stands far from their product's mean.

Whether a review is an outlier depends only on its product and its rating
value, so each operator first decides per (product, rating value) pair,
which is a small aggregated table, and only then attaches the flagged pairs
back to the individual reviews with a skew-aware join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.joins import HOT_ROWS, join_weighted
from revlens.operators.prepare import rated_reviews
from revlens.operators.rankings import check_limit
from revlens.operators.sqlcheck import RATED, rnd
from revlens.session import checkpoint


def rating_values(reviews: DataFrame) -> DataFrame:
    """Rows per (product, rating value)."""
    return rated_reviews(reviews).groupBy("asin", "overall").agg(F.count(F.lit(1)).alias("rows"))


def product_means(reviews: DataFrame) -> DataFrame:
    return rated_reviews(reviews).groupBy("asin").agg(F.avg("overall").alias("game_avg_rating"))


def _mean_gaps(reviews: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """All (product, rating) pairs with the unrounded mean and rounded gap."""
    means = means if means is not None else product_means(reviews)
    pairs = rating_values(reviews).join(means.select("asin", "game_avg_rating"), "asin")
    return pairs.withColumn("diff_from_avg", F.round(F.col("overall") - F.col("game_avg_rating"), 2))


def _attach(reviews: DataFrame, pairs: DataFrame, flagged: Column, hot_rows: int) -> DataFrame:
    """The reviews of the ``flagged`` pairs."""
    facts = rated_reviews(reviews).select("asin", "overall", "reviewerID")
    return join_weighted(facts, pairs, ["asin", "overall"], "rows", hot_rows, flagged)


def rating_outliers(
    reviews: DataFrame,
    threshold: float = 2.0,
    limit: int | None = 1000,
    by: str = "signed",
    hot_rows: int = HOT_ROWS,
    means: DataFrame | None = None,
) -> DataFrame:
    """Reviews more than ``threshold`` stars (rounded to 2 places) from their
    product's mean, the review itself included in the mean.

    ``by='signed'`` ranks by the signed gap, highest first; ``by='absolute'``
    ranks by its size and adds ``abs_diff``. Ties go by product, reviewer
    (NULL last) and rating. ``limit=None`` returns every outlier. ``means``
    may carry precomputed per-product means (``asin``, ``game_avg_rating``).
    """
    check_limit(limit)
    out = _attach(reviews, _mean_gaps(reviews, means), F.abs("diff_from_avg") > threshold, hot_rows)
    tail = [F.asc("asin"), F.asc_nulls_last("reviewerID"), F.asc("overall")]
    if by == "signed":
        cols = ["asin", "overall", "game_avg_rating", "diff_from_avg", "reviewerID"]
        out = out.select(*cols).orderBy(F.desc("diff_from_avg"), *tail)
    elif by == "absolute":
        out = out.withColumn("abs_diff", F.abs("diff_from_avg"))
        cols = ["asin", "overall", "game_avg_rating", "diff_from_avg", "abs_diff", "reviewerID"]
        out = out.select(*cols).orderBy(F.desc("abs_diff"), *tail)
    else:
        raise ValueError("by must be 'signed' or 'absolute'")
    return out.limit(limit) if limit is not None else out


def all_rating_outliers(reviews: DataFrame, threshold: float = 2.0, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every outlier review, largest gap first."""
    return rating_outliers(reviews, threshold, limit=None, by="absolute", hot_rows=hot_rows)


def zscore_outliers(
    reviews: DataFrame, z: float = 2.0, min_reviews: int = 10, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Reviews more than ``z`` sample deviations from their product's mean,
    for products with at least ``min_reviews`` reviews and a spread above 0."""
    stats = (
        rated_reviews(reviews)
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("overall").alias("product_avg"),
            F.stddev_samp("overall").alias("product_std"),
        )
        .where((F.col("n") >= min_reviews) & (F.col("product_std") > 0))
        .drop("n")
    )
    scored = rating_values(reviews).join(stats, "asin").withColumn(
        "z_score", F.abs(F.col("overall") - F.col("product_avg")) / F.col("product_std")
    )
    out = _attach(reviews, scored, F.col("z_score") > z, hot_rows)
    return out.select("asin", "reviewerID", "overall", "product_avg", "product_std", "z_score")


def rating_consensus_trimmed(reviews: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Per product, the mean after repeatedly dropping reviews more than
    ``threshold`` stars (rounded gap) from the current mean, until a pass
    drops nothing or would drop every remaining review.

    The passes run on the per-(product, rating value) histogram, never on
    single reviews, and each pass is checkpointed to cut the lineage. Every
    pass drops at least one rating value of a product, so the number of
    passes is bounded by the number of distinct rating values.
    """
    hist = checkpoint(
        rating_values(reviews).withColumns(
            {"kept": F.lit(True), "done": F.lit(False), "iterations": F.lit(0)}
        )
    )
    product = Window.partitionBy("asin")
    while True:
        kept = F.col("kept")
        # A product has only as many rows here as it has distinct rating
        # values, so these per-product windows stay small however many
        # reviews the product has.
        kept_rows = F.sum(F.when(kept, F.col("rows"))).over(product)
        mean = F.sum(F.when(kept, F.col("overall") * F.col("rows"))).over(product) / kept_rows
        marked = hist.withColumns({"kept_rows": kept_rows, "m": mean}).withColumn(
            "drop", kept & ~F.col("done") & (F.abs(F.round(F.col("overall") - F.col("m"), 2)) > threshold)
        )
        dropped = F.sum(F.when(F.col("drop"), F.col("rows")).otherwise(0)).over(product)
        moves = (dropped > 0) & (dropped < F.col("kept_rows"))
        step = marked.withColumn("moves", moves)
        hist = checkpoint(
            step.select(
                "asin",
                "overall",
                "rows",
                (kept & ~(F.col("drop") & F.col("moves"))).alias("kept"),
                (F.col("done") | ~F.col("moves")).alias("done"),
                (F.col("iterations") + F.col("moves").cast("int")).alias("iterations"),
                "moves",
            )
        )
        if hist.where("moves").isEmpty():
            break
        hist = hist.drop("moves")
    final = hist.groupBy("asin").agg(
        F.sum("rows").alias("review_count"),
        F.sum(F.when(F.col("kept"), F.col("rows")).otherwise(0)).alias("kept_reviews"),
        F.max("iterations").cast("int").alias("iterations"),
        F.round(
            F.sum(F.when(F.col("kept"), F.col("overall") * F.col("rows")))
            / F.sum(F.when(F.col("kept"), F.col("rows"))),
            2,
        ).alias("trimmed_avg"),
    )
    return final.select("asin", "review_count", "kept_reviews", "iterations", "trimmed_avg")


_MEANS = f"(SELECT asin, avg(overall) AS game_avg_rating FROM {RATED} GROUP BY asin)"
_GAPS = f"""
(SELECT r.asin, r.overall, m.game_avg_rating, {rnd('r.overall - m.game_avg_rating', 2)} AS diff_from_avg,
        r.reviewerID
 FROM {RATED} r JOIN {_MEANS} m USING (asin))
"""

RATING_OUTLIERS_SQL = f"""
SELECT asin, overall, game_avg_rating, diff_from_avg, reviewerID FROM {_GAPS}
WHERE diff_from_avg > 2 OR diff_from_avg < -2
ORDER BY diff_from_avg DESC, asin, reviewerID NULLS LAST, overall LIMIT 1000
"""

ALL_RATING_OUTLIERS_SQL = f"""
SELECT asin, overall, game_avg_rating, diff_from_avg, abs(diff_from_avg) AS abs_diff, reviewerID
FROM {_GAPS} WHERE diff_from_avg > 2 OR diff_from_avg < -2
ORDER BY abs_diff DESC, asin, reviewerID NULLS LAST, overall
"""

ZSCORE_OUTLIERS_SQL = f"""
SELECT asin, reviewerID, overall, product_avg, product_std, z_score FROM (
  SELECT r.asin, r.reviewerID, r.overall, s.product_avg, s.product_std,
         abs(r.overall - s.product_avg) / s.product_std AS z_score
  FROM {RATED} r JOIN (SELECT asin, count(*) AS n, avg(overall) AS product_avg,
                              stddev_samp(overall) AS product_std
                       FROM {RATED} GROUP BY asin) s USING (asin)
  WHERE s.n >= 10 AND s.product_std > 0
) WHERE z_score > 2
"""

_KEPT_MEAN = "sum(CASE WHEN kept THEN overall * n END) OVER (PARTITION BY asin) / sum(CASE WHEN kept THEN n END) OVER (PARTITION BY asin)"

RATING_CONSENSUS_TRIMMED_SQL = f"""
WITH RECURSIVE steps(asin, overall, n, kept, it) AS (
  SELECT asin, overall, count(*), true, 0 FROM {RATED} GROUP BY asin, overall
  UNION ALL
  SELECT asin, overall, n, kept AND NOT dropping, it + 1 FROM (
    SELECT *, sum(CASE WHEN dropping THEN n ELSE 0 END) OVER (PARTITION BY asin) AS dropped,
              sum(CASE WHEN kept THEN n ELSE 0 END) OVER (PARTITION BY asin) AS kept_n
    FROM (SELECT *, kept AND abs({rnd('overall - m', 2)}) > 2 AS dropping
          FROM (SELECT *, {_KEPT_MEAN} AS m FROM steps)))
  WHERE dropped > 0 AND dropped < kept_n
)
SELECT asin, sum(n) AS review_count, sum(CASE WHEN kept THEN n ELSE 0 END) AS kept_reviews,
       CAST(it AS INTEGER) AS iterations,
       {rnd('sum(CASE WHEN kept THEN overall * n END) / sum(CASE WHEN kept THEN n END)', 2)} AS trimmed_avg
FROM steps WHERE (asin, it) IN (SELECT asin, max(it) FROM steps GROUP BY asin)
GROUP BY asin, it
"""
