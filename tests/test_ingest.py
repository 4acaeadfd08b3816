"""Classification of landed JSON lines, on lines the test builds."""

from __future__ import annotations

import datetime as dt

import pytest

from revlens.operators import ingest
from revlens.plans import ingest as ingest_plan
from revlens.schema import LINE_RESENDS
from revlens.session import fresh_dir
from tests.conftest import same_rows

# Made-up landed lines for the test, with deliberately broken and odd ones.
LINES = [
    ("f1", 1, '{"asin": "0001", "overall": 5.0, "unixReviewTime": 1538524800, "verified": true}', "valid"),
    ("f1", 2, '{"asin": "0001", "overall": 5, "helpful": [1, 2], "style": {"Format:": "Disc"}}', "valid"),
    ("f1", 3, "", "blank"),
    ("f1", 4, " \t ", "blank"),
    ("f1", 5, "{broken", "invalid"),
    ("f1", 6, '{"overall": "4"}', "invalid"),
    ("f1", 7, '{"unixReviewTime": "1538524800"}', "invalid"),
    ("f1", 8, '{"verified": "yes"}', "invalid"),
    ("f1", 9, '{"unixReviewTime": 1538524800.0}', "invalid"),
    ("f1", 10, '{"helpful": [1, null]}', "invalid"),
    ("f1", 11, '{"helpful": [1, 2.5]}', "invalid"),
    ("f2", 1, '﻿{"asin": "B0X", "reviewText": "caf\\u00e9 \\ud83d\\ude00"}', "valid"),
    ("f2", 2, "﻿", "invalid"),
    ("f2", 3, "[1, 2]", "invalid"),
    ("f2", 4, '{"asin": null, "overall": null, "helpful": []}', "valid"),
    ("f2", 5, '{"asin": "0001", "overall": 5.0, "unixReviewTime": 1538524800, "verified": true}', "valid"),
    ("f2", 6, '{"asin": 12}', "invalid"),
    ("f2", 7, '{"summary": ["a"]}', "invalid"),
    ("f2", 8, '{"asin": "0001", "overall": 5, "helpful": [1, 2], "style": {"Format:": "Disc"}}', "valid"),
    ("f0", 1, '{"asin": "0001", "overall": 5, "helpful": [1, 2], "style": {"Format:": "Disc"}}', "valid"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([r[:3] for r in LINES], "file_name string, line_no bigint, value string")


def test_kinds(spark, lines):
    got = {(r["file_name"], r["line_no"]): r["kind"] for r in ingest.classify_lines(lines).collect()}
    assert got == {(f, n): k for f, n, _, k in LINES}


def test_typed_values(spark, lines):
    rows = {(r["file_name"], r["line_no"]): r for r in ingest.ingested_reviews(ingest.classified_lines(lines)).collect()}
    assert rows[("f1", 1)]["overall"] == 5.0 and rows[("f1", 1)]["unixReviewTime"] == 1538524800
    assert rows[("f1", 1)]["verified"] is True and rows[("f1", 1)]["asin"] == "0001"
    assert rows[("f1", 2)]["helpful"] == [1, 2]
    assert rows[("f2", 1)]["reviewText"] == "café 😀"
    assert rows[("f2", 4)]["asin"] is None and rows[("f2", 4)]["helpful"] == []


def test_audit_counts_and_repeats(spark, lines):
    root = fresh_dir(spark, "test-ingest")
    tables = ingest_plan.ingest_review_lines(spark, lines, root)
    got = tables.audit(spark).collect()
    # f0 sorts first, so its copy of the repeated line is the first occurrence.
    expected = [
        ("f0", 1, 1, 0, 0, 0),
        ("f1", 11, 2, 7, 2, 1),
        ("f2", 8, 4, 4, 0, 2),
    ]
    same_rows(got, expected)
    quarantined = tables.quarantine(spark, with_reason=True).collect()
    assert len(quarantined) == sum(1 for r in LINES if r[3] == "invalid")
    assert all(r["reason"] for r in quarantined)


def python_kind(value: str) -> str:
    """Line classification written plainly in Python, to check the Spark one."""
    import json

    if value.strip(" \t\n\x0b\x0c\r") == "":
        return "blank"
    text = value[1:] if value.startswith("﻿") else value
    try:
        doc = json.loads(text)
    except ValueError:
        return "invalid"
    if not isinstance(doc, dict):
        return "invalid"

    def is_int(x):
        return isinstance(x, int) and not isinstance(x, bool)

    rules = {
        "overall": lambda x: is_int(x) or isinstance(x, float),
        "unixReviewTime": is_int,
        "verified": lambda x: isinstance(x, bool),
        "helpful": lambda x: isinstance(x, list) and all(is_int(e) for e in x),
    }
    for name in ("asin", "reviewerID", "reviewText", "summary", "vote", "reviewTime"):
        rules[name] = lambda x: isinstance(x, str)
    for name, ok in rules.items():
        if doc.get(name) is not None and not ok(doc[name]):
            return "invalid"
    return "valid"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_kinds_match_a_plain_python_reading(spark, request, which):
    import pandas as pd

    from revlens.sources.tables import read_table

    data_dir = request.getfixturevalue(which)
    got = {
        (r["file_name"], r["line_no"]): r["kind"]
        for r in ingest.classify_lines(read_table(spark, data_dir, "review_lines")).collect()
    }
    pdf = pd.read_parquet(f"{data_dir}/review_lines.parquet")
    expected = {(f, int(n)): python_kind(v) for f, n, v in zip(pdf.file_name, pdf.line_no, pdf.value)}
    assert got == expected


# Made-up texts sent again for the lines above: (id, file, line, minute, text).
RESENDS = [
    (1, "f1", 5, 3, '{"asin": "late"}'),
    (2, "f1", 5, 2, '{"asin": "first", "overall": "3"}'),
    (3, "f1", 5, 1, "{broken again"),
    (4, "f1", 8, 1, '{"verified": "yes"}'),
    (5, "f1", 10, 5, '{"asin": "b"}'),
    (6, "f1", 10, 5, '{"asin": "c"}'),
    (7, "f1", 1, 1, '{"asin": "sound before"}'),
    (8, "f9", 1, 1, '{"asin": "never landed"}'),
]


def resends(spark, rows):
    made = [(i, f, n, dt.datetime(2020, 1, 1, 0, minute), v) for i, f, n, minute, v in rows]
    return spark.createDataFrame(made, LINE_RESENDS)


def test_replay_mends_each_line_once(spark, lines):
    """In one replay, in several by time, and repeated; and after a stop that left half of the rows."""
    by_time = sorted(RESENDS, key=lambda r: (r[3], r[0]))
    for batches in ([RESENDS], [RESENDS, RESENDS], [[]] + [[r] for r in by_time]):
        tables = ingest_plan.ingest_review_lines(spark, lines, fresh_dir(spark, "test-replay"))
        before = tables.quarantine(spark).count()
        for batch in batches:
            ingest_plan.replay_quarantine(spark, tables, resends(spark, batch))
        rows = {(r["file_name"], r["line_no"]): r for r in tables.reviews(spark, with_run=True).collect()}
        assert tables.reviews(spark).count() == len(rows)
        mended = {k: (r["asin"], r["overall"]) for k, r in rows.items() if r["run"] == "replay"}
        assert mended == {("f1", 5): ("first", 3.0), ("f1", 6): (None, 4.0), ("f1", 7): (None, None), ("f1", 10): ("b", None)}
        assert rows[("f1", 7)]["unixReviewTime"] == 1538524800
        assert tables.quarantine(spark).count() == before - len(mended)

    some = spark.read.parquet(tables.mended).where("line_no < 7")
    stopped = ingest_plan.ingest_review_lines(spark, lines, fresh_dir(spark, "test-replay"))
    some.write.parquet(stopped.mended)
    ingest_plan.replay_quarantine(spark, stopped, resends(spark, RESENDS))
    same_rows(stopped.reviews(spark, with_run=True).collect(), tables.reviews(spark, with_run=True).collect())


def test_a_delivery_can_be_repeated(spark, lines):
    root = fresh_dir(spark, "test-repeat")
    ingest_plan.ingest_review_lines(spark, lines.where("file_name = 'f1'"), root)
    tables = ingest_plan.ingest_review_lines(spark, lines, root)
    tables = ingest_plan.ingest_review_lines(spark, lines, root)
    assert tables.classified(spark).count() == len(LINES)
