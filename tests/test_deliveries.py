"""Deliveries of JSON files, on files and reviews that the tests make up."""

from __future__ import annotations

import pytest

from revlens.plans.deliveries import DeliveredReviews
from revlens.schema import REVIEWS
from revlens.session import fresh_dir
from tests.conftest import same_rows

FIRST = ['{"asin": "1", "overall": 5}', '{"asin": "1", "overall": 5}', "", "{broken", '{"asin": "3", "overall": 2.0}', '{"asin": "", "overall": 1}']
SECOND = ['{"asin": "1", "overall": 1}', '{"asin": "2", "overall": "4"}', '{"asin": "2"}']


@pytest.fixture
def existing(spark):
    rows = [("1", 2.0), ("1", 3.0), ("2", 4.0), (None, 1.0), ("2", None)]
    return spark.createDataFrame([(a, None, o, *[None] * 7) for a, o in rows], REVIEWS)


def delivered(folder, **files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


def test_a_delivery_counts_once(spark, existing, tmp_path):
    reviews = DeliveredReviews(existing, fresh_dir(spark, "test-deliveries"))
    before = [("1", 2, 2.5, 0, 2.5), ("2", 1, 4.0, 0, 4.0)]
    same_rows(reviews.publish_scores().collect(), before)
    folder = delivered(tmp_path / "a", first=FIRST)
    after = [("", 1, 1.0, 1, None), ("1", 4, 3.75, 2, 2.5), ("2", 1, 4.0, 0, 4.0), ("3", 1, 2.0, 1, None)]
    for _ in range(2):
        reviews.load(folder)
        same_rows(reviews.publish_scores().collect(), after)
    assert [(r["value"], r["reason"]) for r in reviews.quarantine().collect()] == [("{broken", "not valid JSON")]

    (tmp_path / "a" / "second.json").write_text("\n".join(SECOND), encoding="utf-8")
    reviews.load(folder)  # the first file is there already
    same_rows(reviews.publish_scores().collect(), [("", 1, 1.0, 0, 1.0), ("1", 5, 3.2, 1, 3.75), ("2", 1, 4.0, 0, 4.0), ("3", 1, 2.0, 0, 2.0)])


def test_a_stopped_load_leaves_nothing(spark, existing, tmp_path, monkeypatch):
    reviews = DeliveredReviews(existing, fresh_dir(spark, "test-stopped"))
    folder = delivered(tmp_path / "a", first=FIRST)
    log, reviews.lines.log = reviews.lines.log, "nowhere://log"
    with pytest.raises(Exception, match="nowhere"):
        reviews.load(folder)
    reviews.lines.log = log
    assert reviews.quarantine().count() == 0
    reviews.load(folder)
    assert reviews.reviews().where("new").count() == 4
