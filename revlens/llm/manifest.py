"""A Merkle tree over the rows of a dataset, with the proof of every row.

Rows are the leaves. Those of a group stand in order, and every eight nodes in a row make one on the next level, down to one root for
each group; the groups' roots make the root of all in the same way. Whoever has a row, its proof and the root can tell whether the row is as it was.

A group's leaves are cut into aligned blocks, each a complete subtree that one task hashes. Then the blocks exchange their roots round
by round, as in a butterfly: in each round, a block meets one block of each neighbouring subtree, and all of them hash their common
parent. So every block ends up with all levels above it, no round has a group of more than eight, and nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.work_tables import stored
from revlens.operators.numbering import numbered

#: Nodes that make one on the next level.
FANOUT = 8
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values as lowercase hex: each as ``-`` if NULL, else its number of UTF-8 bytes, a colon and its text."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf has by its proof."""
    return F.aggregate(proof, leaf, lambda own, near: F.sha2(F.concat(near["before"], own, near["after"]), 256))


def block_levels(block: pa.Table, height: int) -> list[list[str]]:
    """The digests of a block, sorted by number, level by level. The first block of a tree ends with its own root, as it is either full or the
    whole tree; any other ends at its full height, as it has neighbours."""
    out, first = [block["_leaf"].to_pylist()], block["_block"][0].as_py() == 0
    while len(out[-1]) > 1 if first else len(out) <= height:
        below = ["".join(out[-1][i : i + FANOUT]) for i in range(0, len(out[-1]), FANOUT)]
        out.append([hashlib.sha256(run.encode()).hexdigest() for run in below])
    return out


def in_blocks(leaves: DataFrame, height: int) -> DataFrame:
    """``leaves`` (_tree, _order, _leaf, _row, ...) with their number within the tree and the block that has them."""
    placed = numbered(leaves, ["_order", "_leaf", "_row"], within=["_tree"], name="_number")
    return stored(placed.withColumn("_block", F.shiftright("_number", height * (FANOUT.bit_length() - 1))), "leaves")


def exchanged(blocks: DataFrame, stride: int) -> DataFrame:
    """One round: subtrees of ``stride`` blocks are joined by eights.

    A block meets the blocks of the same place in the neighbouring subtrees. The last subtree may have fewer blocks than places; then each
    of its blocks speaks for several places."""
    child, own, last = F.floor(F.col("_block") / stride), F.col("_block") % stride, F.floor((F.col("blocks") - 1) / stride)
    unfinished = F.col("blocks") > stride
    places = F.sequence(own, F.lit(stride - 1).cast("long"), F.col("blocks") - last * stride)
    sent = blocks.withColumn("child", child).withColumn("place", F.explode(F.when(unfinished & (child == last), places).otherwise(F.array(own))))
    met = F.sort_array(F.collect_list(F.struct("child", "digest")).over(Window.partitionBy("_tree", F.floor(F.col("child") / FANOUT), "place")))
    sent = sent.withColumn("met", met).where(F.col("place") == own)
    side = lambda chosen: F.array_join(F.filter("met", chosen)["digest"], "")
    sent = sent.withColumn("near", F.struct(side(lambda m: m["child"] < F.col("child")).alias("before"), side(lambda m: m["child"] > F.col("child")).alias("after")))
    parent = F.sha2(F.concat("near.before", "digest", "near.after"), 256)
    return sent.select(
        "_tree",
        "_block",
        "blocks",
        F.when(unfinished, parent).otherwise(F.col("digest")).alias("digest"),
        F.when(unfinished, F.concat("above", F.array("near"))).otherwise(F.col("above")).alias("above"),
    )


def block_proofs(placed: DataFrame, height: int) -> DataFrame:
    """(_tree, _block, digest, above) for each block: the root of its tree and the proof of the block's own root."""

    def root(block: pa.Table) -> pa.Table:
        top = block_levels(block.sort_by("_number"), height)[-1]
        return pa.table({"_tree": block["_tree"][:1], "_block": block["_block"][:1], "digest": top})

    needed = placed.select("_tree", "_block", "_number", "_leaf")
    own = stored(needed.groupBy("_tree", "_block").applyInArrow(root, "_tree string, _block long, digest string"), "block-roots")
    many = own.groupBy("_tree").agg(F.count("*").alias("blocks"))
    blocks = stored(own.join(many, "_tree").withColumn("above", F.array().cast(PROOF)), "blocks")
    stride, most = 1, blocks.agg(F.max("blocks")).first()[0] or 0
    while stride < most:
        blocks, stride = stored(exchanged(blocks, stride), "blocks"), stride * FANOUT
    return blocks.drop("blocks")


def leaf_proofs(placed: DataFrame, blocks: DataFrame, height: int) -> DataFrame:
    """All leaves with the other columns of ``blocks`` and their ``proof``: the levels within the block, then those ``above``."""
    own = [c for c in placed.columns if c not in ("_tree", "_block")]
    more = [c for c in blocks.columns if c not in ("_tree", "_block", "above")]
    kinds = {f.name: f.dataType.simpleString() for f in [*placed.schema, *blocks.schema]}

    def prove(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("_number")
        before, after, at, first = [], [], [], 0
        place = np.arange(len(leaves))
        for nodes in block_levels(leaves, height)[:-1]:
            for i in range(len(nodes)):
                run = i // FANOUT * FANOUT
                before.append("".join(nodes[run:i]))
                after.append("".join(nodes[i + 1 : run + FANOUT]))
            at.append(first + place)
            place, first = place // FANOUT, first + len(nodes)
        for near in block["above"][0].as_py():
            before.append(near["before"])
            after.append(near["after"])
            at.append(np.full(len(leaves), len(before) - 1))
        rows = pa.array(np.stack(at, axis=1).ravel() if at else np.zeros(0, int))
        sides = [pa.array(side, pa.string()).take(rows) for side in (before, after)]
        ends = pa.array(np.arange(len(leaves) + 1, dtype=np.int32) * len(at))
        proof = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"]))
        same = {c: pa.repeat(block[c][0], len(leaves)) for c in more}
        return pa.table({c: leaves[c] for c in own} | same | {"proof": proof})

    schema = ", ".join(f"`{c}` {kinds[c]}" for c in [*own, *more]) + f", proof {PROOF}"
    return placed.groupBy("_tree", "_block").cogroup(blocks.groupBy("_tree", "_block")).applyInArrow(prove, schema)


def with_proofs(rows: DataFrame, leaf: str = "leaf", order: str = "doc_id", group: str = "lang", height: int = 4) -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of all) and ``proof``, which :func:`folded` leads from the leaf to the root.

    ``leaf`` holds the digest of each row. Rows stand by ``order`` within their ``group``, NULL first, and then by their digest, so rows that are
    equal in both are interchangeable. NULL is a group too, the first one; the others go by the bytes of their text. A block has ``height`` levels. A table without rows has no root.
    Columns named like the new ones are replaced."""
    kept = rows.drop("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    columns = {"_tree": tree, "_order": F.col(order), "_leaf": F.col(leaf), "_row": F.monotonically_increasing_id()}
    leaves = in_blocks(stored(kept.withColumns(columns), "digests"), height)
    blocks = block_proofs(leaves, height)

    groups = blocks.where("_block = 0").select(F.lit("").alias("_tree"), F.col("_tree").alias("_order"), F.col("digest").alias("_leaf"), F.lit(0).alias("_row"))
    top = in_blocks(groups, height)
    top = leaf_proofs(top, block_proofs(top, height), height).select(F.col("_order").alias("_tree"), F.col("digest").alias("root"), F.col("proof").alias("last"))
    blocks = blocks.withColumnRenamed("digest", "subroot").join(stored(top, "group-proofs"), "_tree")
    blocks = blocks.select("_tree", "_block", "subroot", "root", F.concat("above", "last").alias("above"))
    return leaf_proofs(leaves, blocks, height).select(*kept.columns, "subroot", "root", "proof")
