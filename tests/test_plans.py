"""Plan checks: pruned scans, pushed filters, bounded top-k, no Python in plans."""

from __future__ import annotations

import pytest

from revlens.plans import jobs

LAZY_JOBS = [
    "global_statistics", "rating_distribution", "yearly_activity", "monthly_activity", "weekday_activity",
    "verified_statistics", "top_reviewed", "top_rated", "worst_rated", "top_reviewers", "length_vs_rating",
    "positive_words", "negative_words", "sentiment_word_counts", "rating_outliers", "all_rating_outliers",
    "helpful_reviews", "helpful_votes_by_rating", "rating_shape", "rating_quantiles", "text_statistics",
    "platform_statistics", "platform_yearly_activity", "tfidf_terms", "zscore_outliers",
    "length_rating_correlation", "year_month_activity", "verified_share_by_year", "product_report_card",
    "reviewer_activity_summary", "product_rating_histogram", "product_yearly_trend", "top_products_by_year",
    "approx_distinct_counts", "approx_unique_reviewers_by_year", "approx_text_length_quantiles",
    "review_quality_profile", "parse_lookup_responses", "pending_lookups", "with_product_names",
    "named_leaderboards", "lookup_status_summary",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize("name", ["top_reviewed", "top_rated", "worst_rated", "top_reviewers", "helpful_reviews",
                                  "positive_words", "negative_words", "rating_outliers"])
def test_top_k_is_bounded_heap(spark, sf001, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, sf001))


def test_per_year_top_k_limits_before_shuffle(spark, sf001):
    p = plan(jobs.top_products_by_year(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scan_reads_only_needed_columns_and_pushes_null_filters(spark, sf001):
    p = plan(jobs.global_statistics(spark, sf001))
    assert "ReadSchema: struct<asin:string,reviewerID:string,overall:double>" in p
    assert "IsNotNull(asin)" in p and "IsNotNull(overall)" in p


def test_building_a_report_runs_no_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    for name in ("top_rated", "rating_outliers", "positive_words", "tfidf_terms", "rating_distribution",
                 "review_quality_profile", "platform_statistics", "with_product_names"):
        getattr(jobs, name)(spark, sf001)
    assert len(tracker.getJobIdsForGroup(None)) == before
    jobs.top_rated(spark, sf001).collect()
    assert len(tracker.getJobIdsForGroup(None)) > before
