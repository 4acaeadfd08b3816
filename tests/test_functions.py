"""Column functions: vote parsing, tokenizer, text measures, calendar keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.functions import code_points, parse_vote, token_array, tokens, utc_date, word_count

VOTES = [
    ("2", 2), ("1,709", None), (" 12 ", 12), ("7.0", 7), ("n/a", None), ("", None), ("2,5", None),
    ("+4", 4), ("-3", -3), ("5.7", 5), ("1e2", None), ("\t9\n", 9), ("7.", None), (None, None),
    ("99999999999", 99999999999),
]


def test_vote_parsing(spark):
    df = spark.createDataFrame(VOTES, "vote string, expected bigint")
    got = df.select(parse_vote("vote").alias("v"), "expected").collect()
    assert [r["v"] for r in got] == [r["expected"] for r in got]


def test_vote_parsing_with_separators(spark):
    df = spark.createDataFrame([("1,234",), ("2,5",), (" 1,000.0 ",)], "vote string")
    assert [r[0] for r in df.select(parse_vote("vote", strip_separators=True)).collect()] == [1234, 25, 1000]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Don't stop: well-made, GREAT game!", ["dont", "stop", "wellmade", "great", "game"]),
        ("Pésimo juego", ["psimo", "juego"]),
        ("a bcd efgh", ["abcd", "efgh"]),
        ("  tabs\tand\x0bvertical\x0cfeed\rcr  ", ["tabs", "vertical", "feed"]),
        ("ＡＢＣＤ full width", ["full", "width"]),
        ("", []),
    ],
)
def test_tokens(spark, text, expected):
    df = spark.createDataFrame([(text,)], "reviewText string")
    got = df.select(F.filter(token_array("reviewText"), lambda w: F.length(w) > 3)).first()[0]
    assert got == expected
    assert df.select(tokens("reviewText")).first()[0] == expected


def test_text_measures(spark):
    df = spark.createDataFrame([("héllo wörld 😀",), ("",), ("  a \t b\n",), (None,)], "t string")
    got = df.select(code_points("t"), word_count("t")).collect()
    assert [tuple(r) for r in got] == [(13, 3), (0, 0), (8, 2), (None, None)]


def test_utc_dates_before_1970(spark):
    df = spark.createDataFrame([(-1,), (0,), (86399,), (86400,)], "s bigint")
    got = [str(r[0]) for r in df.select(utc_date("s")).collect()]
    assert got == ["1969-12-31", "1970-01-01", "1970-01-01", "1970-01-02"]
