"""Hand-computed cases: a tiny review file with every awkward value."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revlens.operators import outliers, rankings, ratings, temporal
from revlens.sources.tables import read_reviews

# Made-up reviews for the test; the last line is malformed on purpose.
EDGE_LINES = [
    '{"asin":"0700026657","reviewerID":"U1","overall":5.0,"unixReviewTime":1514764800,"verified":true,"vote":"1,234","reviewText":"Don\'t stop: well-made, GREAT game!"}',
    '{"asin":"0700026657","reviewerID":"U2","overall":5.0,"unixReviewTime":1514764800,"verified":true,"vote":"5","reviewText":"great\\ngame  null"}',
    '{"asin":"0700026657","reviewerID":"U3","overall":5.0,"unixReviewTime":1515283200,"verified":false,"vote":"4","reviewText":""}',
    '{"asin":"0700026657","reviewerID":"U1","overall":1.0,"unixReviewTime":1483228800,"verified":false,"reviewText":"Pésimo juego 100% bad"}',
    '{"asin":"B2","reviewerID":"U2","overall":1.0,"verified":true,"vote":"12"}',
    '{"asin":"B2","overall":5.0,"unixReviewTime":1483228800,"reviewText":"fine"}',
    '{"asin":"B3","reviewerID":"U4","overall":3.0,"unixReviewTime":1515283200,"verified":true,"reviewText":"average"}',
    '{"reviewerID":"U5","overall":4.0}',
    '{"asin":"B4","reviewerID":"U6"}',
    "{broken",
]


@pytest.fixture(scope="module")
def edge(spark):
    folder = tempfile.mkdtemp(prefix="revlens-edge-")
    with open(os.path.join(folder, "reviews.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(EDGE_LINES) + "\n")
    return read_reviews(spark, folder, format="json")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_global_statistics(edge):
    assert rows(ratings.global_statistics(edge)) == [(3.5714, 1.9024, 3.619, 1.0, 5.0, 7, 3, 4)]


def test_rating_distribution(edge):
    assert rows(ratings.rating_distribution(edge)) == [(1.0, 2, 28.57), (3.0, 1, 14.29), (5.0, 4, 57.14)]


def test_calendar_reports(edge):
    assert rows(temporal.yearly_activity(edge)) == [(2017, 2, 3.0), (2018, 4, 4.5)]
    assert rows(temporal.monthly_activity(edge)) == [(1, 6, 4.0)]
    assert rows(temporal.weekday_activity(edge)) == [(None, 1, 1.0), (1, 4, 3.5), (2, 2, 5.0)]


@pytest.mark.parametrize("zone", ["UTC", "America/Lima", "Asia/Tokyo"])
def test_calendar_ignores_session_time_zone(spark, edge, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows(temporal.yearly_activity(edge)) == [(2017, 2, 3.0), (2018, 4, 4.5)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_product_rankings(edge):
    expected = [("0700026657", 4, 4.0), ("B2", 2, 3.0), ("B3", 1, 3.0)]
    assert rows(rankings.top_reviewed(edge)) == expected
    assert rows(rankings.top_rated(edge)) == []
    assert rows(rankings.worst_rated(edge)) == []
    assert rows(rankings.product_scores(edge)) == [("0700026657", 4.0, 4), ("B2", 3.0, 2), ("B3", 3.0, 1)]


def test_outliers_exclude_exactly_two(edge):
    assert rows(outliers.rating_outliers(edge)) == [("0700026657", 1.0, 4.0, -3.0, "U1")]


def test_verified_and_reviewers(edge):
    got = sorted(rows(ratings.verified_statistics(edge)), key=lambda r: (r[0] is not None, r[0]))
    assert got == [(None, 1, 5.0, None), (False, 2, 3.0, 2.83), (True, 4, 3.5, 1.91)]
    assert rows(rankings.top_reviewers(edge)) == [
        ("U1", 2, 3.0), ("U2", 2, 3.0), ("U3", 1, 5.0), ("U4", 1, 3.0), (None, 1, 5.0)
    ]


def test_helpful_votes(edge):
    assert rows(rankings.helpful_reviews(edge)) == [("B2", 1.0, 12), ("0700026657", 5.0, 5)]
    assert rows(rankings.helpful_reviews(edge, strip_separators=True)) == [
        ("0700026657", 5.0, 1234), ("B2", 1.0, 12), ("0700026657", 5.0, 5)
    ]


def test_empty_input_gives_one_global_row(spark, edge):
    empty = edge.where(F.lit(False))
    assert rows(ratings.global_statistics(empty)) == [(None, None, None, None, None, 0, 0, 0)]
    assert rows(ratings.rating_shape(empty)) == [(0, None, None, None)]
    assert rows(ratings.rating_quantiles(empty)) == [(0.25, None), (0.5, None), (0.75, None)]


def test_negative_limit_rejected(edge):
    with pytest.raises(ValueError):
        rankings.top_reviewed(edge, limit=-1)


def test_exact_repeats_see_microseconds(spark):
    import datetime as dt

    from revlens.operators import quality
    from revlens.schema import REVIEWS

    t = dt.datetime(2018, 1, 1, 0, 0, 0, 1000)
    rows = [("A", "U", 5.0, 1, True, None, None, None, None, t)] * 2 + [
        ("A", "U", 5.0, 1, True, None, None, None, None, t + dt.timedelta(microseconds=1))
    ]
    df = spark.createDataFrame(rows, REVIEWS)
    got = {r["check"]: r["failing_rows"] for r in quality.review_quality_profile(df).collect()}
    assert got["exact_repeats"] == 1
    assert got["redelivered"] == 2


def test_missing_required_column_is_named(spark):
    from revlens.operators.prepare import prepare_reviews

    df = spark.createDataFrame([("A",)], "asin string")
    with pytest.raises(ValueError, match="overall"):
        prepare_reviews(df)


def test_caller_column_names_are_mapped(spark, edge):
    from revlens.operators.prepare import prepare_reviews

    theirs = edge.withColumnsRenamed({"asin": "product_id", "overall": "stars"})
    got = prepare_reviews(theirs, columns={"product_id": "asin", "stars": "overall"})
    assert got.count() == 7
    assert {"year", "month", "day_of_week", "text_length", "review_time"} <= set(got.columns)


def test_reviews_with_an_inferred_schema(spark):
    folder = tempfile.mkdtemp(prefix="revlens-infer-")
    with open(os.path.join(folder, "r.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(EDGE_LINES[:-1]) + "\n")
    inferred = read_reviews(spark, folder, format="json", schema=None)
    assert "asin" in inferred.columns and inferred.count() == 9
