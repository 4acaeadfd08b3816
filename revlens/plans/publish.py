"""The batch report job: the fifteen standard reports from one scan.

The reviews are read once with a declared schema, reduced to the columns
the reports use and persisted. One per-product summary feeds the product
rankings, the outlier report and the distinct product count; one
per-reviewer summary feeds the reviewer ranking and the distinct reviewer
count; one tokenizing pass counts the words of both sentiment classes;
one small calendar cube (rows per rating, year, month and weekday) feeds
the rating distribution and the year, month and weekday reports. Every report is written as a headed CSV folder into a
fresh run folder, in its own row order, and the run is marked published
only after all reports have committed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revlens.operators import outliers, rankings, ratings, temporal, text
from revlens.functions import code_points
from revlens.operators.prepare import rated_reviews
from revlens.sources.reports import mark_published, published_reports, read_report, write_report

_PRODUCT_RANKING = "asin string, review_count bigint, avg_rating double"


@dataclass(frozen=True)
class Report:
    """A stored report: how to build it, its declared columns and row order."""

    name: str
    build: Callable[[DataFrame, "Shared"], DataFrame]
    ddl: str
    order: tuple[Callable[[], Column], ...]
    bounded: bool = True

    def sort_keys(self) -> list[Column]:
        return [k() for k in self.order]


@dataclass(frozen=True)
class Shared:
    """Intermediate results several reports are built from."""

    summary: DataFrame
    words: DataFrame | None = None
    reviewers: DataFrame | None = None
    calendar: DataFrame | None = None


def _desc(c):
    return lambda: F.desc(c)


def _asc(c):
    return lambda: F.asc(c)


def _asc_nulls_last(c):
    return lambda: F.asc_nulls_last(c)


def _asc_nulls_first(c):
    return lambda: F.asc_nulls_first(c)


REPORTS: tuple[Report, ...] = (
    Report(
        "global_statistics",
        lambda r, s: ratings.global_statistics(r, products=s.summary, reviewers=s.reviewers),
        "mean_rating double, std_rating double, variance_rating double, min_rating double, "
        "max_rating double, total_reviews bigint, unique_products bigint, unique_reviewers bigint",
        (),
    ),
    Report(
        "rating_distribution",
        lambda r, s: ratings.rating_distribution(r, cube=s.calendar),
        "overall double, count bigint, percentage double",
        (_asc("overall"),),
    ),
    Report(
        "yearly_activity",
        lambda r, s: temporal.yearly_activity(r, cube=s.calendar),
        "year int, review_count bigint, avg_rating double",
        (_asc("year"),),
    ),
    Report(
        "monthly_activity",
        lambda r, s: temporal.monthly_activity(r, cube=s.calendar),
        "month int, review_count bigint, avg_rating double",
        (_asc("month"),),
    ),
    Report(
        "top_reviewed_games",
        lambda r, s: rankings.top_reviewed(r, summary=s.summary),
        _PRODUCT_RANKING,
        (_desc("review_count"), _asc("asin")),
    ),
    Report(
        "top_rated_games",
        lambda r, s: rankings.top_rated(r, summary=s.summary),
        _PRODUCT_RANKING,
        (_desc("avg_rating"), _desc("review_count"), _asc("asin")),
    ),
    Report(
        "worst_rated_games",
        lambda r, s: rankings.worst_rated(r, summary=s.summary),
        _PRODUCT_RANKING,
        (_asc("avg_rating"), _desc("review_count"), _asc("asin")),
    ),
    Report(
        "length_vs_rating",
        lambda r, s: text.length_vs_rating(r, length_column="text_length" if "text_length" in r.columns else None),
        "text_length_bin string, review_count bigint, avg_rating double, avg_length double",
        (_asc("avg_rating"), _asc("text_length_bin")),
    ),
    Report(
        "positive_words_frequency",
        lambda r, s: text.positive_words(r, counts=s.words),
        "word string, frequency bigint",
        (_desc("frequency"), _asc("word")),
    ),
    Report(
        "negative_words_frequency",
        lambda r, s: text.negative_words(r, counts=s.words),
        "word string, frequency bigint",
        (_desc("frequency"), _asc("word")),
    ),
    Report(
        "rating_outliers",
        lambda r, s: outliers.rating_outliers(
            r, means=s.summary.select("asin", F.col("avg_score").alias("game_avg_rating"))
        ),
        "asin string, overall double, game_avg_rating double, diff_from_avg double, reviewerID string",
        (_desc("diff_from_avg"), _asc("asin"), _asc_nulls_last("reviewerID"), _asc("overall")),
    ),
    Report(
        "verified_statistics",
        lambda r, s: ratings.verified_statistics(r),
        "verified boolean, review_count bigint, avg_rating double, std_rating double",
        (),
    ),
    Report(
        "day_of_week_analysis",
        lambda r, s: temporal.weekday_activity(r, cube=s.calendar),
        "day_of_week int, review_count bigint, avg_rating double",
        (_asc_nulls_first("day_of_week"),),
    ),
    Report(
        "helpful_votes_analysis",
        lambda r, s: rankings.helpful_reviews(r),
        "asin string, overall double, vote_count int",
        (_desc("vote_count"), _asc("asin"), _asc("overall")),
    ),
    Report(
        "top_reviewers",
        lambda r, s: rankings.top_reviewers(r, summary=s.reviewers),
        "reviewerID string, review_count bigint, avg_rating_given double",
        (_desc("review_count"), _asc_nulls_last("reviewerID")),
    ),
)

RESULTS = Report(
    "results",
    lambda r, s: rankings.product_scores(r, summary=s.summary),
    "asin string, avg_score double, review_count bigint",
    (_desc("avg_score"), _asc("asin")),
    bounded=False,
)

BY_NAME = {rep.name: rep for rep in (*REPORTS, RESULTS)}

# Columns the standard reports read.
REPORT_COLUMNS = ["asin", "reviewerID", "overall", "unixReviewTime", "verified", "vote", "reviewText"]


def _write_counted(df: DataFrame, path: str, single_file: bool) -> int:
    """Writes a report and returns its row count, observed during the write
    itself rather than by reading the files again."""
    seen = Observation()
    write_report(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, single_file)
    return int(seen.get["rows"])


def publish_report_set(
    spark: SparkSession,
    reviews: DataFrame,
    run_root: str,
    reports: tuple[Report, ...] = REPORTS,
    concurrency: int = 8,
    names: list[str] | None = None,
) -> DataFrame:
    """Writes each report to ``run_root/<name>`` and returns one row per report
    (``report_name``, ``row_count``), read from the run's published marker.

    Reports are submitted ``concurrency`` at a time: most are small jobs over
    the persisted input, and running several keeps every core busy. ``names``
    restricts the run to some of the reports.
    """
    if names is not None:
        unknown = set(names) - {rep.name for rep in reports}
        if unknown:
            raise ValueError(f"unknown report(s): {', '.join(sorted(unknown))}")
        reports = tuple(rep for rep in reports if rep.name in set(names))
    level = StorageLevel.MEMORY_AND_DISK
    narrow = rated_reviews(reviews).select(*REPORT_COLUMNS, code_points("reviewText").alias("text_length"))
    prepared = narrow.persist(level)
    summary = rankings.product_summary(prepared).persist(level)
    words = text.class_word_counts(prepared).persist(level)
    reviewers = rankings.reviewer_summary(prepared).persist(level)
    calendar = temporal.calendar_cube(prepared).persist(level)
    shared = Shared(summary, words, reviewers, calendar)
    try:
        prepared.count()  # one scan fills the cache; reports that start at once would each read the input

        def one(rep: Report) -> tuple[str, int]:
            path = f"{run_root}/{rep.name}"
            return rep.name, _write_counted(rep.build(prepared, shared), path, rep.bounded)

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            counts = list(pool.map(one, reports))
        mark_published(spark, run_root, counts)
    finally:
        calendar.unpersist()
        reviewers.unpersist()
        words.unpersist()
        summary.unpersist()
        prepared.unpersist()
    return published_reports(spark, run_root)


def write_results(spark: SparkSession, reviews: DataFrame, run_root: str) -> DataFrame:
    """The basic job: every product's unrounded mean and count, stored as the
    ``results`` report (sorted, in as many parts as the data needs)."""
    rep = RESULTS
    path = f"{run_root}/{rep.name}"
    rows = _write_counted(rep.build(reviews, Shared(rankings.product_summary(reviews))), path, single_file=False)
    mark_published(spark, run_root, [(rep.name, rows)])
    return load_report(spark, run_root, rep.name)


def load_report(spark: SparkSession, run_root: str, name: str, limit: int | None = None) -> DataFrame:
    """A report of a published run, typed and in report order."""
    published_reports(spark, run_root).count()
    rep = BY_NAME[name]
    return read_report(spark, f"{run_root}/{name}", rep.ddl, rep.sort_keys(), limit)


def stored_report_slice(
    spark: SparkSession, reviews: DataFrame, run_root: str, name: str = "top_rated_games", limit: int = 100
) -> DataFrame:
    """Writes one report, then serves its first ``limit`` rows from the stored
    file with the declared types."""
    rankings.check_limit(limit)
    rep = BY_NAME[name]
    path = f"{run_root}/{rep.name}"
    rows = _write_counted(rep.build(reviews, Shared(rankings.product_summary(reviews))), path, rep.bounded)
    mark_published(spark, run_root, [(rep.name, rows)])
    return load_report(spark, run_root, name, limit)


def _report_set_sql() -> str:
    sources = {
        "global_statistics": ratings.GLOBAL_STATISTICS_SQL,
        "rating_distribution": ratings.RATING_DISTRIBUTION_SQL,
        "yearly_activity": temporal.YEARLY_ACTIVITY_SQL,
        "monthly_activity": temporal.MONTHLY_ACTIVITY_SQL,
        "top_reviewed_games": rankings.TOP_REVIEWED_SQL,
        "top_rated_games": rankings.TOP_RATED_SQL,
        "worst_rated_games": rankings.WORST_RATED_SQL,
        "length_vs_rating": text.LENGTH_VS_RATING_SQL,
        "positive_words_frequency": text.POSITIVE_WORDS_SQL,
        "negative_words_frequency": text.NEGATIVE_WORDS_SQL,
        "rating_outliers": outliers.RATING_OUTLIERS_SQL,
        "verified_statistics": ratings.VERIFIED_STATISTICS_SQL,
        "day_of_week_analysis": temporal.WEEKDAY_ACTIVITY_SQL,
        "helpful_votes_analysis": rankings.HELPFUL_REVIEWS_SQL,
        "top_reviewers": rankings.TOP_REVIEWERS_SQL,
    }
    parts = [
        f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({sql})) AS row_count"
        for name, sql in sources.items()
    ]
    return "\nUNION ALL\n".join(parts)


# DuckDB statement giving the row count of every report of the set.
PUBLISH_REPORT_SET_SQL = _report_set_sql()
