"""Recommendations on ratings that the tests make up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revlens.operators.recommend import product_recommendations
from revlens.sources.tables import read_table

SCHEMA = "reviewerID string, asin string, overall double"


def by_reviewer(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r["reviewerID"], r["rank"])):
        found.setdefault(r["reviewerID"], []).append(r)
    return found


def check_laws(rows, known, products):
    found = by_reviewer(rows)
    for reviewer, own in known.items():
        got = found.pop(reviewer, [])
        assert len(got) == min(10, len(products - own))
        assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
        suggested = {r["asin"] for r in got}
        assert len(suggested) == len(got) and suggested <= products - own
        ratings = [r["predicted_rating"] for r in got]
        assert ratings == sorted(ratings, reverse=True) and all(1 <= x <= 5 for x in ratings)
    assert not found


def test_laws_hold_for_all_reviewers(spark, odd):
    reviews = read_table(spark, odd, "reviews")
    rated = reviews.where("reviewerID is not null and asin is not null and overall is not null")
    known = {}
    for r in rated.select("reviewerID", "asin").distinct().collect():
        known.setdefault(r["reviewerID"], set()).add(r["asin"])
    found = product_recommendations(reviews)
    check_laws(found.collect(), known, set().union(*known.values()))
    means = rated.groupBy("asin").agg(F.avg("overall").alias("mean"))
    assert found.join(means, "asin").agg(F.avg("mean")).first()[0] > rated.agg(F.avg("overall")).first()[0]


def test_reviewers_get_what_their_like_enjoy(spark):
    """Two camps each love their own products and dislike the others'. One reviewer knows all products, one all but three."""
    rng = random.Random(1)
    products = [(camp, f"{camp}{i:02}") for camp in "ab" for i in range(40)]
    rows = [
        (f"{own}-{k}", asin, 5.0 if camp == own else 1.0)
        for own in "ab"
        for k in range(60)
        for camp, asin in rng.sample(products, 25)
    ]
    rows += [("all", asin, 3.0) for _, asin in products] + [("most", asin, float("nan")) for _, asin in products[3:]]
    rows += [rows[0]] * 5 + [(None, "a01", 5.0), ("none", None, 5.0), ("none", "a01", None)]
    found = product_recommendations(spark.createDataFrame(rows, SCHEMA)).collect()
    known = {}
    for reviewer, asin, overall in rows:
        if None not in (reviewer, asin, overall):
            known.setdefault(reviewer, set()).add(asin)
    check_laws(found, known, {asin for _, asin in products})
    camps = [r["asin"][0] == r["reviewerID"][0] for r in found if "-" in r["reviewerID"]]
    assert sum(camps) > 0.9 * len(camps)


def test_no_ratings(spark):
    assert product_recommendations(spark.createDataFrame([("x", None, 1.0)], SCHEMA)).collect() == []
