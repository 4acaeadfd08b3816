"""The product dimension, product age and cohorts, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revlens.operators.catalog import product_catalog, ratings_by_product_age, written_date
from revlens.operators.retention import reviewer_retention
from tests.conftest import same_rows

LISTING = "asin string, title string, brand string, platform string, price string, rank string, release_date string"


def seconds(*day):
    return int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp())


def test_dates_that_exist(spark):
    texts = {
        "March 4, 2011": dt.date(2011, 3, 4),
        "February 29, 2012": dt.date(2012, 2, 29),
        "December 31, 1999": dt.date(1999, 12, 31),
    } | dict.fromkeys(["February 29, 2011", "April 31, 2011", "Mai 4, 2011", "March 0, 2011", "March 4, 0000", "March 4, 11", " March 4, 2011", "March 4, 2011\n", "4 March 2011", "", None])
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["d"] for r in table.select("t", written_date(F.col("t")).alias("d")).collect()} == texts


def test_listings_are_merged_column_by_column(spark):
    rows = [
        ("1", "<b>Star</b> Drift ", " Acme", " PC ", "$1,299.00", "12,345 in Video Games (", "March 4, 2011"),
        ("1", "star drift", "", "pc", "$19.99", "9 in Video Games (", "March 3, 2012"),
        ("1", "star drift", "", "pc", "$19.99", "9 in Video Games (", "March 3, 2012"),
        ("2", "<i> </i>", None, "\t", "$5.10 - $24.99", "12 in Books", "soon"),
        ("3", "a < b", "é", "Wii", "$12,99.00", "99999999999999999999 in Video Games", "May 1, 2000"),
        ("4", None, None, None, "$99999999999.00", None, None),
    ]
    found = product_catalog(spark.createDataFrame(rows, LISTING)).collect()
    expected = [
        ("1", "Star Drift", "Acme", "pc", Decimal("19.99"), 9, dt.date(2011, 3, 4), 3),
        ("2", None, None, None, None, None, None, 1),
        ("3", "a < b", "é", "wii", None, None, dt.date(2000, 5, 1), 1),
        ("4", None, None, None, None, None, None, 1),
    ]
    same_rows(found, expected)


def test_age_at_review_time(spark):
    catalog = spark.createDataFrame([("1", dt.date(2011, 3, 4)), ("2", None)], "asin string, release_date date")
    rows = [("1", 5.0, seconds(2011, 3, 4)), ("1", 4.0, seconds(2012, 3, 2, 23)), ("1", 2.0, seconds(2012, 3, 3)), ("1", 1.0, seconds(2011, 3, 3, 23)), ("1", 1.0, 0)]
    rows += [("1", 3.0, None), ("2", 3.0, 0), ("3", 3.0, 0), ("3", 3.0, 0), (None, 1.0, 0), ("1", None, 0)]
    reviews = spark.createDataFrame(rows, "asin string, overall double, unixReviewTime long")
    expected = [(0, 2, 1, 4.5), (1, 1, 1, 2.0), (-1, 2, 1, 1.0), (None, 4, 3, 3.0)]
    same_rows(ratings_by_product_age(reviews, catalog).collect(), expected)


def test_cohorts(spark):
    years = {"a": [2001, 2001, 2003], "b": [2001], "c": [2002, 2003, 2004], "d": [2003]}
    rows = [(r, "1", 5.0, seconds(y, 12, 31, 23)) for r, own in years.items() for y in own]
    rows += [(None, "1", 5.0, 0), ("b", None, 5.0, 0), ("b", "1", None, 0), ("b", "1", 5.0, None)]
    reviews = spark.createDataFrame(rows, "reviewerID string, asin string, overall double, unixReviewTime long")
    expected = [(2001, 2001, 2, 2, 1.0), (2001, 2003, 1, 2, 0.5), (2002, 2002, 1, 1, 1.0), (2002, 2003, 1, 1, 1.0), (2002, 2004, 1, 1, 1.0), (2003, 2003, 1, 1, 1.0)]
    same_rows(reviewer_retention(reviews).collect(), expected)
    assert reviewer_retention(reviews.union(reviews)).count() == len(expected)
