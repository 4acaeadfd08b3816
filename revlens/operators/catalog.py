"""The product dimension: one typed row for each product of the raw catalog, and ratings seen along it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import utc_date
from revlens.operators.prepare import rated_reviews
from revlens.operators.sqlcheck import RATED, rnd, utc

BLANKS = " \t\n\x0b\f\r"
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
# A whole number with or without thousands commas.
NUMBER = "[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+"
DAYS_PER_YEAR = 365


def _clean(text: Column) -> Column:
    """Without blanks at its ends; NULL if nothing is left."""
    return F.nullif(F.btrim(text, F.lit(BLANKS)), F.lit(""))


def _number(text: Column, pattern: str, kind: str) -> Column:
    """The number in the first group of ``pattern``, or NULL if the text doesn't match or the number doesn't fit."""
    return F.regexp_replace(F.regexp_extract(text, pattern, 1), ",", "").try_cast(kind)


def written_date(text: Column) -> Column:
    """The date of a text like ``March 4, 2011``; NULL for other texts and for days that don't exist."""
    pattern = f"^({'|'.join(MONTHS)}) ([0-9]{{1,2}}), ([0-9]{{4}})\\z"
    part = lambda i: F.regexp_extract(text, pattern, i)
    month = F.array_position(F.array(*map(F.lit, MONTHS)), part(1)).cast("int")
    year, day = part(3).try_cast("int"), part(2).try_cast("int")
    first = F.when((month > 0) & (year > 0), F.make_date(year, month, F.lit(1)))
    return F.when((day > 0) & (day <= F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def product_catalog(listings: DataFrame) -> DataFrame:
    """One row for each product: title, brand, platform, price, sales_rank and release_date as the smallest value in any of its
    listings, and how many listings it has.

    Titles lose their HTML tags. Prices must be single amounts in dollars, ranks must be among video games, and dates must be written out;
    anything else is NULL."""
    title = F.regexp_replace("title", "<[^<>]*>", "")
    typed = listings.select(
        "asin",
        _clean(title).alias("title"),
        _clean(F.col("brand")).alias("brand"),
        F.lower(_clean(F.col("platform"))).alias("platform"),
        _number(F.col("price"), f"^\\$((?:{NUMBER})\\.[0-9]{{2}})\\z", "decimal(12,2)").alias("price"),
        _number(F.col("rank"), f"^({NUMBER}) in Video Games", "bigint").alias("sales_rank"),
        written_date(F.col("release_date")).alias("release_date"),
    )
    values = [F.min(c).alias(c) for c in typed.columns if c != "asin"]
    return typed.groupBy("asin").agg(*values, F.count(F.lit(1)).alias("listings"))


def ratings_by_product_age(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews, products and mean rating for each full year of 365 days between a product's release and the review: -1 before the release,
    and NULL if either date is unknown.

    Reviews are counted for each product and day first, so that a popular product brings no more rows to the join than it has days."""
    days = rated_reviews(reviews).groupBy("asin", utc_date("unixReviewTime").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("total"))
    released = catalog.where("release_date is not null").select("asin", "release_date")
    age = F.greatest(F.floor(F.date_diff("day", "release_date") / DAYS_PER_YEAR), F.lit(-1)).cast("int")
    known = F.col("day").isNotNull() & F.col("release_date").isNotNull()
    aged = days.join(released, "asin", "left").withColumn("age_year", F.when(known, age))
    products = aged.groupBy("age_year", "asin").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return products.groupBy("age_year").agg(
        F.sum("n").alias("review_count"), F.count(F.lit(1)).alias("products"), F.round(F.sum("total") / F.sum("n"), 2).alias("avg_rating")
    )


_TRIM = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUMBER = "([0-9]{1,3}(,[0-9]{3})+|[0-9]+)"

PRODUCT_CATALOG_SQL = f"""
SELECT asin, min(nullif(trim(regexp_replace(title, '<[^<>]*>', '', 'g'), {_TRIM}), '')) AS title,
       min(nullif(trim(brand, {_TRIM}), '')) AS brand, min(lower(nullif(trim(platform, {_TRIM}), ''))) AS platform,
       min(CASE WHEN regexp_full_match(price, '\\${_NUMBER}\\.[0-9]{{2}}')
                THEN TRY_CAST(replace(substr(price, 2), ',', '') AS DECIMAL(12,2)) END) AS price,
       min(TRY_CAST(replace(nullif(regexp_extract(rank, '^{_NUMBER} in Video Games', 1), ''), ',', '') AS BIGINT)) AS sales_rank,
       min(CASE WHEN regexp_full_match(release_date, '[A-Z][a-z]+ [0-9]{{1,2}}, [0-9]{{4}}')
                THEN CAST(try_strptime(release_date, '%B %d, %Y') AS DATE) END) AS release_date,
       count(*) AS listings
FROM product_meta GROUP BY asin
"""

RATINGS_BY_PRODUCT_AGE_SQL = f"""
SELECT CAST(CASE WHEN days < 0 THEN -1 ELSE days // 365 END AS INTEGER) AS age_year, count(*) AS review_count,
       count(DISTINCT asin) AS products, {rnd('avg(overall)', 2)} AS avg_rating
FROM (SELECT r.asin, r.overall, date_diff('day', c.release_date, CAST({utc('r.unixReviewTime')} AS DATE)) AS days
      FROM {RATED} r LEFT JOIN ({PRODUCT_CATALOG_SQL}) c USING (asin))
GROUP BY 1
"""
