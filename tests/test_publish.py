"""The report job: one run folder, every report stored in order and typed."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest

from revlens.plans import jobs, publish
from revlens.session import fresh_dir
from revlens.sources.tables import read_table
from tests.conftest import same_rows


@pytest.fixture(scope="module")
def run(spark, sf001):
    root = fresh_dir(spark, "test-reports")
    summary = publish.publish_report_set(spark, read_table(spark, sf001, "reviews"), root)
    return root, {r["report_name"]: r["row_count"] for r in summary.collect()}


def test_all_fifteen_reports_published(run):
    _, counts = run
    assert sorted(counts) == sorted(r.name for r in publish.REPORTS)
    assert counts["global_statistics"] == 1
    assert all(n >= 0 for n in counts.values())


def test_stored_reports_equal_direct_results(spark, sf001, run):
    root, counts = run
    reviews = read_table(spark, sf001, "reviews")
    from revlens.operators import rankings

    summary = publish.Shared(rankings.product_summary(reviews))
    for rep in publish.REPORTS:
        stored = publish.load_report(spark, root, rep.name).collect()
        direct = rep.build(reviews, summary).collect()
        same_rows(stored, direct, ordered=bool(rep.order))
        assert len(stored) == counts[rep.name]


def test_files_hold_rows_in_report_order_and_keep_leading_zeros(spark, run):
    root, _ = run
    for rep in publish.REPORTS:
        parts = sorted(glob.glob(os.path.join(root.removeprefix("file:"), rep.name, "part-*.csv")))
        assert len(parts) == 1, rep.name
    stored = pd.read_csv(glob.glob(os.path.join(root.removeprefix("file:"), "top_reviewed_games", "part-*.csv"))[0], dtype=str)
    typed = publish.load_report(spark, root, "top_reviewed_games").toPandas()
    assert list(stored["asin"]) == list(typed["asin"])
    assert any(a.startswith("0") for a in stored["asin"]) or all(len(a) == 10 for a in stored["asin"])


def test_unpublished_run_is_an_error(spark):
    root = fresh_dir(spark, "test-missing")
    with pytest.raises(Exception):
        publish.load_report(spark, root, "top_rated_games").collect()


def test_negative_limit_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        publish.stored_report_slice(spark, read_table(spark, sf001, "reviews"), fresh_dir(spark, "x"), limit=-1)


def test_results_report_round_trip(spark, sf001):
    out = jobs.product_scores(spark, sf001).collect()
    from revlens.operators import rankings

    direct = rankings.product_scores(read_table(spark, sf001, "reviews")).collect()
    same_rows(out, direct, ordered=True)


def test_failed_run_is_never_published(spark, sf001):
    def broken(r, s):
        raise RuntimeError("made-up failure for the test")

    reports = (publish.REPORTS[0], publish.Report("broken", broken, "x int", ()))
    root = fresh_dir(spark, "test-failed-run")
    with pytest.raises(RuntimeError):
        publish.publish_report_set(spark, read_table(spark, sf001, "reviews"), root, reports=reports)
    with pytest.raises(Exception):
        publish.load_report(spark, root, "global_statistics").collect()


def test_report_subset(spark, sf001):
    root = fresh_dir(spark, "test-subset")
    out = publish.publish_report_set(
        spark, read_table(spark, sf001, "reviews"), root, names=["top_rated_games", "yearly_activity"]
    ).collect()
    assert sorted(r["report_name"] for r in out) == ["top_rated_games", "yearly_activity"]
    with pytest.raises(ValueError):
        publish.publish_report_set(spark, read_table(spark, sf001, "reviews"), root, names=["nope"])
