"""Round trips through the file formats the library reads and writes."""

from __future__ import annotations

import json
import os
import tempfile

from revlens.operators import enrich
from revlens.session import fresh_dir
from revlens.sources.lookups import name_records_equal, read_name_records, write_name_records
from revlens.sources.reports import read_report, write_report
from revlens.sources.store import VersionedStore
from revlens.sources.tables import read_reviews, read_table
from tests.conftest import same_rows


def test_name_records_json_round_trip(spark, odd):
    merged = enrich.merge_lookups(read_table(spark, odd, "name_cache"), read_table(spark, odd, "lookup_responses"))
    path = fresh_dir(spark, "test-names")
    write_name_records(merged, path)
    back = read_name_records(spark, path)
    assert name_records_equal(back, merged)
    assert any("ó" in (r["product_name"] or "") for r in back.collect())


def test_name_records_from_a_json_array(spark):
    folder = tempfile.mkdtemp(prefix="revlens-names-")
    # Made-up name records for the test, stored as one JSON array.
    records = [
        {"asin": "0000000024", "product_name": "Juego de prueba", "url": "https://www.amazon.com/dp/0000000024",
         "status": "success"},
        {"asin": "B000000001", "product_name": "N/A - Error de conexión",
         "url": "https://www.amazon.com/dp/B000000001", "status": "connection_error"},
    ]
    with open(os.path.join(folder, "names.json"), "w", encoding="utf-8") as f:
        json.dump(records, f, ensure_ascii=False, indent=2)
    got = read_name_records(spark, folder, format="json_array").collect()
    assert [(r["asin"], r["status"], r["fetched_at"]) for r in got] == [
        ("0000000024", "success", None),
        ("B000000001", "connection_error", None),
    ]


def test_reviews_json_and_parquet_agree(spark, odd):
    parquet = read_table(spark, odd, "reviews")
    path = fresh_dir(spark, "test-reviews-json")
    parquet.write.json(path)
    same_rows(read_reviews(spark, path, format="json").collect(), parquet.collect())


def test_versioned_store_keeps_every_version(spark):
    store = VersionedStore(fresh_dir(spark, "test-store"))
    assert store.latest(spark) is None
    store.publish(spark.range(3).toDF("x"), 1)
    store.publish(spark.range(5).toDF("x"), 2)
    assert store.latest(spark)[0] == 2
    assert store.read(spark).count() == 5
    assert spark.read.parquet(store.path_of(spark, 1)).count() == 3


def test_scale_settings():
    from revlens.session import scale_settings

    small = scale_settings(10 << 20, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * (1 << 40), total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600


def test_command_line_job(spark, sf001):
    from revlens.__main__ import main

    out = fresh_dir(spark, "test-cli")
    assert main(["job", "top_rated", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_report_formats_round_trip(spark, sf001):
    from revlens.operators import rankings
    from revlens.sources.reports import write_report

    top = rankings.top_rated(read_table(spark, sf001, "reviews"))
    for fmt in ("parquet", "json"):
        path = fresh_dir(spark, f"test-report-{fmt}")
        write_report(top, path, single_file=True, format=fmt)
        back = spark.read.schema("asin string, review_count bigint, avg_rating double").format(fmt).load(path)
        same_rows(back.collect(), top.collect(), ordered=True)


def test_command_line_stream(spark, odd):
    import os
    import shutil

    from revlens.__main__ import main
    from revlens.streaming import aggregates

    root = fresh_dir(spark, "test-cli-stream").removeprefix("file:")
    os.makedirs(f"{root}/landing")
    shutil.copy(f"{odd}/reviews.parquet", f"{root}/landing/part-0.parquet")
    assert main(["stream", "scores", f"{root}/landing", f"{root}/store", f"{root}/ckpt", "--available-now"]) == 0
    from revlens.operators import rankings

    same_rows(
        aggregates.product_scores_view(spark, f"{root}/store").collect(),
        rankings.product_scores(read_table(spark, odd, "reviews")).collect(),
    )


def test_every_text_comes_back_from_a_stored_report(spark):
    # Made-up ids with everything that a CSV file can get wrong.
    ids = ["", None, "\n", "\r", "a\r\nb", '"', ",", " x ", "\\", '\\"', '"\n"', "\u0000", "#x", "null", "0012", "é"]
    path = fresh_dir(spark, "test-report")
    write_report(spark.createDataFrame([(x, i, x) for i, x in enumerate(ids)], "asin string, n int, other string"), path)
    found = read_report(spark, path, "asin string, n int, other string").collect()
    assert {r["n"]: (r["asin"], r["other"]) for r in found} == {i: (x, x) for i, x in enumerate(ids)}
