"""Linked and nearest vectors against a comparison of all pairs. The vectors are drawn for the tests."""

import numpy as np
from pyspark.sql import functions as F

import revlens.llm.similar_vectors as module
from revlens.llm.similar_vectors import similar_vectors
from revlens.llm.vector_index import nearest

SCHEMA = "vec_id long, embedding array<float>, links string, id int"  # the last two clash with inner names


def drawn(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(600, 32))
    near = base[:40].repeat(5, axis=0) + rng.normal(size=(200, 32)) * 0.25
    crowd = base[50] + rng.normal(size=(150, 32)) * 0.1
    x = np.concatenate([base, near, crowd, base[:30], base[60:61].repeat(80, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0]]
    rows += [(len(x) + i, v, None, None) for i, v in enumerate(odd)] + [(None, [1.0] * 32, None, None)]
    x = x.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return spark.createDataFrame(rows, SCHEMA).repartition(4), x, len(odd)


def of_all_pairs(x):
    """(links, component) of each row."""
    linked = x @ x.T >= 0.9
    label = np.arange(len(x))
    while (new := np.where(linked, label, len(x)).min(axis=1)).tolist() != label.tolist():
        label = new
    return {i: (int(linked[i].sum()) - 1, int(label[i])) for i in range(len(x))}


def test_links_and_components_equal_those_of_all_pairs(spark):
    table, x, odd = drawn(spark)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(table).collect()}
    assert found == of_all_pairs(x) | {len(x) + i: (0, len(x) + i) for i in range(odd)}


def test_no_pair_is_lost_between_cells(spark, monkeypatch):
    """Pairs just above the limit, in clusters and few dimensions, over many cells of several parts."""
    monkeypatch.setattr(module, "PART_ROWS", 100)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 12)).repeat(40, axis=0) + rng.normal(size=(1200, 12)) * 0.5
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    x = np.concatenate([base, 0.902 * base + np.sqrt(1 - 0.902**2) * aside]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(table).collect()}
    x = x.astype(float)
    assert found == of_all_pairs(x / np.linalg.norm(x, axis=1, keepdims=True))


def test_nearest_vectors_are_found(spark):
    table, x, _ = drawn(spark)
    found = nearest(table, F.col("id") % 20 == 0).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, len(x), 20):
        score = (x * x[q]).sum(axis=1)
        score[q] = -2
        best = np.lexsort((np.arange(len(x)), -score))[:5].tolist()
        assert len(by_query[q]) == 5 and all(abs(s - score[i]) < 1e-12 for i, s in by_query[q])
        hits += len({i for i, _ in by_query[q]} & set(best))
    assert set(by_query) == set(range(0, len(x), 20))
    assert hits >= 0.9 * 5 * len(by_query)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_vectors(empty).collect() == []
    assert nearest(empty, F.col("id") % 20 == 0).collect() == []


def test_blocks_leave_few_pairs_and_lose_none():
    """Each pair above the limit is a candidate of exactly one block, whatever rows it is met with; few others are."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(1500, 50))
    x[1000:] = x[:500] + rng.normal(size=(500, 50)) * 0.45  # around the limit
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    blocks = module.Blocks(50, 0.9)
    assert blocks.count == 4
    turned = blocks.rotated(x)
    assert np.allclose(turned.reshape(1500, -1) @ turned.reshape(1500, -1).T, x @ x.T)
    met = np.zeros((1500, 1500), int)
    for block in range(blocks.count):
        for i, j in ((0, 700), (700, 1500)):
            for a, b in blocks.candidates(blocks.rotated(x[i:j]), turned, block):
                met[a + i, b] += 1
    linked = x @ x.T >= 0.9
    assert 100 < np.triu(linked, 1).sum() < 500
    assert met.max() == 1 and met[linked].all() and (met == met.T).all()
    assert met.sum() - linked.sum() < 0.002 * met.size
