"""Proofs against a plain tree. The rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from revlens.llm.manifest import folded, row_digest, with_proofs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(leaves):
    """The root of some leaves and the siblings of each on the way, by place."""
    paths, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            run = own // 8 * 8
            paths[i] += [x for k, x in enumerate(nodes[run : run + 8], run) if k != own]
            at[i] = own // 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("height", [1, 4])
def test_proofs_equal_those_of_a_plain_tree(spark, height):
    """With a height of 1, there are several rounds between blocks."""
    sizes = {None: 1, "": 8, "de": 9, "en": 700, "fr": 65, "é": 3}
    rows = [(i, lang, f"text {i}") for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, lang string, root string").repartition(5)
    table = table.withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("root")))
    found = with_proofs(table, height=height)
    found = found.withColumn("again", folded(F.col("leaf"), F.col("proof")))
    found = {r["doc_id"]: r for r in found.collect()}
    leaves = {}
    for i, lang, text in rows:
        fields = [str(i), lang, text]
        leaf = sha("".join("-" if x is None else f"{len(x.encode())}:{x}" for x in fields))
        assert found[i]["leaf"] == leaf
        leaves.setdefault(lang, []).append((i, leaf))
    trees = {lang: plain([leaf for _, leaf in own]) for lang, own in leaves.items()}
    root, above = plain([trees[lang][0] for lang in sizes])
    for upper, lang in zip(above, sizes, strict=True):
        subroot, paths = trees[lang]
        for (i, _), path in zip(leaves[lang], paths, strict=True):
            own = "".join(near["before"] + near["after"] for near in found[i]["proof"])
            assert (found[i]["subroot"], found[i]["root"], own) == (subroot, root, "".join(path + upper))
            assert found[i]["again"] == root


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a")] * 20 + [(None, None)] * 3, "doc_id long, lang string")
    table = table.withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang")))
    found = with_proofs(table).withColumn("again", folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == 23 and {r["again"] for r in found} == {found[0]["root"]}
    assert with_proofs(table.where("doc_id > 1")).collect() == []
