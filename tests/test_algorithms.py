"""Operators without a single SQL statement, checked by brute force or bounds."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revlens.operators import classifier, curate, enrich, outliers, ratings, temporal
from revlens.sources.tables import read_table
from tests.conftest import same_rows


def half_up(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def trimmed_by_hand(values: list[float]) -> tuple[int, int, int, float]:
    kept = list(values)
    passes = 0
    while True:
        m = sum(kept) / len(kept)
        stay = [v for v in kept if not abs(half_up(v - m, 2)) > 2]
        if len(stay) == len(kept) or not stay:
            break
        kept, passes = stay, passes + 1
    return len(values), len(kept), passes, half_up(sum(kept) / len(kept), 2)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rating_consensus_trimmed_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    reviews = read_table(spark, data_dir, "reviews")
    got = outliers.rating_consensus_trimmed(reviews).collect()
    pdf = pd.read_parquet(f"{data_dir}/reviews.parquet", columns=["asin", "overall"]).dropna()
    expected = [(a, *trimmed_by_hand(list(g["overall"]))) for a, g in pdf.groupby("asin")]
    same_rows(got, expected)


def test_consensus_on_built_rows(spark):
    # Invented ratings: one product needs two passes, one would lose every row.
    rows = [("P1", v) for v in (5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 1.0, 2.0, 10.0)] + [("P2", 1.0), ("P2", 5.0)]
    df = spark.createDataFrame(rows, "asin string, overall double")
    got = {r["asin"]: tuple(r)[1:] for r in outliers.rating_consensus_trimmed(df).collect()}
    for asin in ("P1", "P2"):
        assert got[asin] == trimmed_by_hand([v for a, v in rows if a == asin])


def test_hot_key_path_gives_the_same_outliers(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    cold = outliers.all_rating_outliers(reviews).collect()
    hot = outliers.all_rating_outliers(reviews, hot_rows=1).collect()
    same_rows(hot, cold, ordered=True)
    z_cold = outliers.zscore_outliers(reviews).collect()
    z_hot = outliers.zscore_outliers(reviews, hot_rows=0).collect()
    same_rows(z_hot, z_cold)


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    exact = ratings.global_statistics(reviews).first()
    approx = ratings.approx_distinct_counts(reviews).first()
    assert abs(approx[0] - exact["unique_products"]) <= 0.05 * exact["unique_products"]
    assert abs(approx[1] - exact["unique_reviewers"]) <= 0.05 * exact["unique_reviewers"]


def test_approx_reviewers_by_year_within_five_percent(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    got = {r["year"]: r for r in temporal.approx_unique_reviewers_by_year(reviews).collect()}
    pdf = pd.read_parquet(f"{sf001}/reviews.parquet").dropna(subset=["asin", "overall", "unixReviewTime"])
    pdf["year"] = pd.to_datetime(pdf["unixReviewTime"], unit="s").dt.year
    for year, g in pdf.groupby("year"):
        assert got[year]["review_count"] == len(g)
        exact = g["reviewerID"].dropna().nunique()
        assert abs(got[year]["approx_unique_reviewers"] - exact) <= 0.05 * exact + 1e-9


def test_classifier_held_out_accuracy(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    scored = classifier.sentiment_classifier(reviews)
    acc = classifier.held_out_accuracy(scored).first()
    assert acc["held_out_reviews"] > 100
    assert acc["accuracy"] > 0.75
    with_text = reviews.where("asin IS NOT NULL AND overall IS NOT NULL AND reviewText IS NOT NULL").count()
    assert scored.count() == with_text


def test_curated_merge_is_idempotent_in_any_split(spark, odd):
    reviews = read_table(spark, odd, "reviews")
    whole = curate.latest_review_versions(reviews)
    late, early = reviews.where(F.col("landed_at") >= "2010-01-01"), reviews.where(F.col("landed_at") < "2010-01-01")
    stepwise = curate.merge_latest(curate.merge_latest(None, late), early)
    again = curate.merge_latest(stepwise, reviews)
    same_rows(stepwise.collect(), whole.collect())
    same_rows(again.collect(), whole.collect())


def test_merge_lookups_is_idempotent(spark, odd):
    store, responses = read_table(spark, odd, "name_cache"), read_table(spark, odd, "lookup_responses")
    once = enrich.merge_lookups(store, responses)
    twice = enrich.merge_lookups(once, responses)
    same_rows(twice.collect(), once.collect())
    assert once.count() == once.select("asin").distinct().count()


def test_rating_shape_matches_pandas(spark, odd):
    got = ratings.rating_shape(read_table(spark, odd, "reviews")).first()
    x = pd.read_parquet(f"{odd}/reviews.parquet").dropna(subset=["asin", "overall"])["overall"]
    m2 = ((x - x.mean()) ** 2).mean()
    assert got["median_rating"] == x.median()
    assert math.isclose(got["skewness"], ((x - x.mean()) ** 3).mean() / m2**1.5, rel_tol=1e-9)
    assert math.isclose(got["kurtosis"], ((x - x.mean()) ** 4).mean() / m2**2 - 3, rel_tol=1e-9)


def test_reviewer_bias_hot_path_agrees(spark, sf001):
    from revlens.operators import bias

    reviews = read_table(spark, sf001, "reviews")
    same_rows(
        bias.reviewer_rating_bias(reviews, hot_rows=1).collect(),
        bias.reviewer_rating_bias(reviews).collect(),
    )


def test_calendar_cube_gives_the_same_reports(spark, odd):
    from revlens.operators import temporal

    reviews = read_table(spark, odd, "reviews")
    cube = temporal.calendar_cube(reviews)
    for op in (temporal.yearly_activity, temporal.monthly_activity, temporal.weekday_activity,
               ratings.rating_distribution):
        same_rows(op(reviews, cube=cube).collect(), op(reviews).collect(), ordered=True)


def test_pending_lookups_can_retry_failures(spark, odd):
    reviews, store = read_table(spark, odd, "reviews"), read_table(spark, odd, "name_cache")
    plain = {r["asin"] for r in enrich.pending_lookups(reviews, store).collect()}
    retry = {r["asin"] for r in enrich.pending_lookups(reviews, store, retry_failed=True).collect()}
    latest = {r["asin"]: r["status"] for r in enrich.latest_cached(store).collect()}
    reviewed = {r["asin"] for r in reviews.where("asin IS NOT NULL AND overall IS NOT NULL").collect()}
    assert plain == reviewed - set(latest)
    assert retry == plain | {a for a in reviewed if a in latest and latest[a] != "success"}


def test_curated_upsert_rewrites_only_touched_months(spark, odd):
    from revlens.plans import curation
    from revlens.session import fresh_dir
    from revlens.sources.partitioned import PartitionedStore

    reviews = read_table(spark, odd, "reviews")
    root = fresh_dir(spark, "test-curated")
    old = reviews.where(F.col("unixReviewTime") < 1300000000)
    new = reviews.where(F.col("unixReviewTime") >= 1300000000)
    curation.upsert_curated_reviews(spark, old, root, granularity="month")
    first = PartitionedStore(root).latest(spark)[1]
    curation.upsert_curated_reviews(spark, new, root, granularity="month")
    second = PartitionedStore(root).latest(spark)[1]
    untouched = {m for m in first if m < "2011-03"}
    assert untouched and all(second[m] == first[m] for m in untouched)
    result = curation.upsert_curated_reviews(spark, reviews, root, granularity="month")
    same_rows(result.collect(), curate.latest_review_versions(reviews).collect())


def test_grouped_shape_and_quantiles_match_whole_table_per_group(spark, odd):
    reviews = read_table(spark, odd, "reviews").withColumn("v", F.coalesce(F.col("verified"), F.lit(False)))
    grouped = {r["v"]: r for r in ratings.rating_shape(reviews, by=["v"]).collect()}
    for flag in (True, False):
        whole = ratings.rating_shape(reviews.where(F.col("v") == flag)).first()
        same_rows([tuple(grouped[flag])[1:]], [tuple(whole)])
    q = ratings.rating_quantiles(reviews, by=["v"]).where("v").select("p", "quantile").collect()
    same_rows(q, ratings.rating_quantiles(reviews.where("v")).collect())


def lookup_record_by_hand(error_kind, status, body):
    """The response rules written plainly in Python, to check the Spark ones."""
    import json

    if error_kind in ("timeout", "connection"):
        return "connection_error", "N/A - Error de conexión"
    if error_kind is not None or status is None:
        return "unexpected_error", "N/A - Error inesperado"
    if status != 200:
        return f"http_error_{status}", f"N/A - Error {status}"
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if body is None or (doc is None and body.strip() != "null"):
        return "connection_error", "N/A - Error de conexión"
    result = doc.get("result") if isinstance(doc, dict) else None
    detail = result.get("detail") if isinstance(result, dict) else None
    if not isinstance(detail, dict) or not detail:
        return "no_details", "N/A - Detalles no encontrados"
    for key in ("title", "title_excluding_variant_name"):
        if isinstance(detail.get(key), str) and detail[key] != "":
            return "success", detail[key]
    return "success", "N/A - Título no encontrado"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lookup_rules_match_a_plain_python_reading(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {
        r["request_id"]: (r["status"], r["product_name"])
        for r in enrich.parse_lookup_responses(read_table(spark, data_dir, "lookup_responses")).collect()
    }
    pdf = pd.read_parquet(f"{data_dir}/lookup_responses.parquet")
    expected = {
        int(rid): lookup_record_by_hand(ek, None if pd.isna(st) else int(st), body)
        for rid, ek, st, body in zip(pdf.request_id, pdf.error_kind, pdf.http_status, pdf.body)
    }
    assert got == expected


def test_model_quality_agrees_with_a_count_by_hand(spark, sf001):
    scored = classifier.sentiment_classifier(read_table(spark, sf001, "reviews")).cache()
    q = classifier.model_quality(scored).first()
    rows = [r for r in scored.collect() if r["held_out"] and r["sentiment"] is not None]
    assert q["held_out_reviews"] == len(rows)
    assert abs(q["accuracy"] - sum(r["sentiment"] == r["predicted_sentiment"] for r in rows) / len(rows)) < 1e-12
    pos_pred = [r for r in rows if r["predicted_sentiment"] == "positive"]
    hits = sum(r["sentiment"] == "positive" for r in pos_pred)
    assert abs(q["positive_precision"] - hits / len(pos_pred)) < 1e-12
    scored.unpersist()
