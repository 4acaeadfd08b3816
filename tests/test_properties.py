"""Properties that hold on any input: totals agree, top-k prefixes, settings do not matter."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.operators import rankings, ratings, temporal
from revlens.schema import REVIEWS
from revlens.sources.tables import read_table
from tests.conftest import same_rows

# Made-up review rows: few ids so groups repeat, odd ratings and votes, NULLs everywhere.
review_rows = st.lists(
    st.tuples(
        st.sampled_from(["0001", "0002", "B0X", None]),
        st.sampled_from(["A1", "A2", "A3", None]),
        st.sampled_from([1.0, 2.0, 3.0, 4.0, 5.0, 0.0, 10.0, None]),
        st.one_of(st.none(), st.integers(min_value=-86400 * 400, max_value=1_600_000_000)),
        st.sampled_from([True, False, None]),
        st.sampled_from(["5", " 12 ", "1,234", "7.0", "n/a", "", None]),
        st.sampled_from(["Great game!", "", "café  bien\tno", "WASTE of money", None]),
    ),
    min_size=0,
    max_size=30,
)


def frame(spark, rows):
    full = [r + (None, None, None) for r in rows]
    df = spark.createDataFrame(full, REVIEWS.simpleString().replace("struct<", "").rstrip(">").replace(":", " "))
    return df.withColumn("landed_at", F.current_timestamp())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=review_rows)
def test_counts_add_up(spark, rows):
    df = frame(spark, rows)
    total = ratings.global_statistics(df).first()["total_reviews"]
    assert sum(r["count"] for r in ratings.rating_distribution(df).collect()) == total
    assert sum(r["review_count"] for r in ratings.verified_statistics(df).collect()) == total
    assert sum(r["review_count"] for r in temporal.weekday_activity(df).collect()) == total
    assert total == sum(1 for r in rows if r[0] is not None and r[2] is not None)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=review_rows, k=st.integers(min_value=0, max_value=4))
def test_top_k_is_a_prefix(spark, rows, k):
    df = frame(spark, rows)
    small = rankings.top_reviewed(df, limit=k).collect()
    larger = rankings.top_reviewed(df, limit=k + 1).collect()
    assert larger[: len(small)] == small


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi_mode(spark, sf001, ansi):
    reviews = read_table(spark, sf001, "reviews")
    before = spark.conf.get("spark.sql.ansi.enabled")
    expected = rankings.helpful_reviews(reviews).collect()
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        same_rows(rankings.helpful_reviews(reviews).collect(), expected, ordered=True)
        assert ratings.helpful_votes_by_rating(reviews).count() > 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def vote_by_hand(vote):
    """The vote rule written plainly in Python, to check the Spark expression."""
    import re

    if vote is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\x0c\r]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\x0b\x0c\r]*", vote)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    votes=st.lists(
        st.one_of(
            st.none(),
            st.text(alphabet=" \t\n+-.,0123456789ab", max_size=8),
            st.integers(min_value=-(10**12), max_value=10**12).map(str),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_vote_parsing_matches_a_plain_python_reading(spark, votes):
    from revlens.functions import parse_vote

    df = spark.createDataFrame([(v,) for v in votes], "vote string")
    got = [r[0] for r in df.select(parse_vote("vote")).collect()]
    assert got == [vote_by_hand(v) for v in votes]


def tokens_by_hand(text):
    """The tokenizer rule written plainly in Python, to check the Spark one."""
    import re

    kept = re.sub(r"[^a-z \t\n\x0b\x0c\r]", "", text.lower())
    return [t for t in re.split(r"[ \t\n\x0b\x0c\r]+", kept) if len(t) >= 4]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    texts=st.lists(
        st.text(alphabet="abcdWXYZ éÉİKΣßﬁ'-\t\n\x0b\xa0😀ＡＢ", max_size=30), min_size=1, max_size=40
    )
)
def test_tokens_match_a_plain_python_reading(spark, texts):
    from revlens.functions import tokens

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got == [tokens_by_hand(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(seconds=st.lists(st.integers(min_value=-(2**34), max_value=2**34), min_size=1, max_size=40))
def test_calendar_keys_match_python_datetime(spark, seconds):
    import datetime as dt

    from revlens.operators.prepare import with_calendar

    df = with_calendar(spark.createDataFrame([(s,) for s in seconds], "unixReviewTime bigint"))
    got = [(r["year"], r["month"], r["day_of_week"]) for r in df.collect()]
    epoch = dt.datetime(1970, 1, 1)
    expected = []
    for s in seconds:
        d = (epoch + dt.timedelta(seconds=s)).date()
        expected.append((d.year, d.month, d.isoweekday() % 7 + 1))
    assert got == expected
