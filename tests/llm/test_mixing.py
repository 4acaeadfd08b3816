"""Mixing sources, on documents that the test makes up."""

import random
from collections import Counter

from pyspark.sql import functions as F

from revlens.llm.mixing import mixed


def test_weights_meet_the_repetition_limit(spark):
    rng = random.Random(1)
    sources = {"web": 6000, "books": 1500, None: 700, "code": 60}
    rows = [(i, s, rng.randint(5, 15)) for i, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, source string, own int")
    found = mixed(table, tokens=F.col("own"), max_repeats=3.0).collect()
    before, after = Counter(), Counter()
    for _, source, n in rows:
        before[source] += n
    for r in found:
        after[r["source"]] += r["own"]
    assert {r["doc_id"] for r in found if r["mix_pass"] == 0} == {i for i, _, _ in rows}
    assert len({(r["doc_id"], r["mix_pass"]) for r in found}) == len(found)
    repeats = {s: after[s] / before[s] for s in sources}
    assert repeats["web"] == 1 and 2.5 < repeats["code"] <= 3.2
    # Each source gains by the same power of its share.
    assert repeats["web"] < repeats["books"] < repeats[None] < repeats["code"]
    early = Counter(r["source"] for r in found if r["mix_place"] < 0.5)
    assert 0.4 < early["web"] / 6000 < 0.6
