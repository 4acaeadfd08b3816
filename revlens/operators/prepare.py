"""Review preparation: the cleaned relation every report starts from."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import code_points, utc_date, utc_timestamp

REQUIRED = ("asin", "overall")


def rename_columns(raw: DataFrame, columns: Mapping[str, str] | None) -> DataFrame:
    """Maps a caller's column names onto the review columns (``{theirs: ours}``)."""
    if not columns:
        return raw
    return raw.withColumnsRenamed(dict(columns))


def require(df: DataFrame, *names: str) -> None:
    """Raises a ValueError naming any column an operator needs but lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")


def rated_reviews(raw: DataFrame) -> DataFrame:
    """Rows with both a product and a rating; nothing else is cleaned.

    Exact repeats, re-deliveries and out-of-range ratings are kept and
    counted as they are.
    """
    require(raw, *REQUIRED)
    return raw.where(F.col("asin").isNotNull() & F.col("overall").isNotNull())


def prepare_reviews(raw: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Rated reviews plus UTC calendar fields and the text length.

    ``review_time`` is the review instant; ``year``, ``month`` and
    ``day_of_week`` (1 Sunday to 7 Saturday) are its UTC calendar fields,
    NULL when the time is NULL. ``text_length`` counts code points.
    """
    df = rated_reviews(rename_columns(raw, columns))
    day = utc_date("unixReviewTime")
    return df.withColumns(
        {
            "review_time": utc_timestamp("unixReviewTime"),
            "year": F.year(day),
            "month": F.month(day),
            "day_of_week": F.dayofweek(day),
            "text_length": code_points("reviewText"),
        }
    )


def with_calendar(df: DataFrame) -> DataFrame:
    """Adds ``day``, ``year``, ``month`` and ``day_of_week`` from ``unixReviewTime``."""
    day = utc_date("unixReviewTime")
    return df.withColumns(
        {"day": day, "year": F.year(day), "month": F.month(day), "day_of_week": F.dayofweek(day)}
    )


# DuckDB statement for the prepared relation, used to test prepare_reviews.
PREPARE_REVIEWS_SQL = """
SELECT asin, reviewerID, overall, unixReviewTime, verified, vote, reviewText, summary, helpful, landed_at,
       to_timestamp(unixReviewTime) AS review_time,
       CAST(year(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(dayofweek(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week,
       CAST(length(reviewText) AS INTEGER) AS text_length
FROM reviews
WHERE asin IS NOT NULL AND overall IS NOT NULL
"""
