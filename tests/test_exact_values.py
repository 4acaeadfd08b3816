"""Values that must come through exactly: whole JSON values, large votes and ids with blanks. All rows are made up."""

from pyspark.sql import functions as F

from revlens.functions import parse_vote
from revlens.functions.json import whole_json
from revlens.sources.reports import write_report


def test_only_whole_json_values_count(spark):
    good = ['{"a": 1}', " [1, 2] ", "null", '"x"']
    bad = ['{"a": 1}{"b": 2}', '{"a": 1} trailing', '{"a": 1}, {"b": 2}', "1],[2", "{} <html>", "", "{"]
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string").select("v", whole_json(F.col("v")).isNotNull().alias("ok"))
    assert {r["v"]: r["ok"] for r in rows.collect()} == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_votes_beyond_32_bits_and_line_ends(spark):
    rows = spark.createDataFrame([("3000000000",), ("12\u0085",), ("12 ",)], "vote string")
    assert [r[0] for r in rows.select(parse_vote("vote")).collect()] == [3_000_000_000, None, 12]


def test_ids_in_csv_reports_stay_exact(spark, tmp_path):
    ids = [" A1 ", "A1", 'a"b', "a\\", 'c\\"d', "x,y"]
    write_report(spark.createDataFrame([(i,) for i in ids], "asin string"), str(tmp_path / "report"))
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    assert sorted(r[0] for r in spark.read.options(**options).csv(str(tmp_path / "report")).collect()) == sorted(ids)
