"""Web archives written and read back. The pages are made up for the test."""

import base64
import hashlib
import random

from revlens.llm import queries


def test_all_pages_come_back(spark, tmp_path):
    rng = random.Random(1)
    pages = [(i, f"http://x.example/{i}", rng.choice(["", None, "<p>same</p>", "<p>été</p>\r\n\r\n" * 500, f"<p>{i}</p>"])) for i in range(400)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(6).write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.archived_pages(spark, str(tmp_path)).collect()
    last = {html or "": i for i, _, html in pages}
    expected = {}
    for i, _, html in pages:
        body = (html or "").encode()
        first = last[html or ""]
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected[i] = (len(body), digest, "response" if first == i else "revisit", None if first == i else first, None)
    assert {r["page_id"]: tuple(r)[1:] for r in found} == expected and len(found) == len(pages)
