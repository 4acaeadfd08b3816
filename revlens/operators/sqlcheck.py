"""Pieces shared by the DuckDB statements that state what each report returns.

Each operator module keeps, next to its code, a DuckDB statement over the
raw tables that computes the same result independently; tests compare the
two. These helpers spell Spark's semantics in DuckDB.
"""

from __future__ import annotations

# Rated reviews: rows with both a product and a rating.
RATED = "(SELECT * FROM reviews WHERE asin IS NOT NULL AND overall IS NOT NULL)"


def rnd(expr: str, places: int) -> str:
    """Half-up rounding of the decimal text of a double, as Spark's round does."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


def utc(expr: str = "unixReviewTime") -> str:
    """Naive UTC timestamp of epoch seconds."""
    return f"make_timestamp(CAST({expr} AS BIGINT) * 1000000)"


def year(expr: str = "unixReviewTime") -> str:
    return f"CAST(year({utc(expr)}) AS INTEGER)"


def month(expr: str = "unixReviewTime") -> str:
    return f"CAST(month({utc(expr)}) AS INTEGER)"


def weekday(expr: str = "unixReviewTime") -> str:
    return f"CAST(dayofweek({utc(expr)}) + 1 AS INTEGER)"


# Tokens of reviewText: lower-case, keep a-z and ASCII whitespace, split on whitespace runs.
TOKENS = (
    "string_split_regex(regexp_replace(lower(reviewText), '[^a-z \\t\\n\\x0B\\f\\r]', '', 'g'), "
    "'[ \\t\\n\\x0B\\f\\r]+')"
)

# Vote text to its integer value, NULL when it is not a plain number.
VOTE = (
    "TRY_CAST(NULLIF(regexp_extract(vote, "
    "'^[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]+)(\\.[0-9]+)?[ \\t\\n\\x0B\\f\\r]*$', 1), '') AS INTEGER)"
)
