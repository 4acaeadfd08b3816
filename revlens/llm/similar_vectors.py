"""Link vectors whose cosine is high, by way of blocks in which close vectors must be close as well.

The vectors are rotated, so that distances spread evenly over all dimensions, and split into a few blocks. Two vectors within
a squared distance are within an equal share of it in one block at least. So each block is searched for the pairs within its
share, and only those are compared in full. A pair counts in the first block that has it.

The search of a block loses nothing either. Every vector is at home in the cell of its nearest landmark there, and visits the
cells where one within reach can be at home: what is at home in a cell lies on its landmark's side of the plane halfway to any
other landmark, and a vector farther than its reach beyond that plane meets nothing there. Groups of similar vectors visit few
cells; vectors spread evenly over many dimensions visit many, and the work grows with the square of their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from revlens.llm.components import components
from revlens.llm.vectors import directions, parts, usable
from revlens.llm.work_tables import stored

CELLS = 1024
#: About as many vectors are at home in a cell. Hosts and guests of a cell are split into parts of this size, and each pair of
#: parts is a group of its own.
PART_ROWS = 16384


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node reachable by the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        for end in (a, b):
            np.minimum.at(after, label[end], low)
            np.minimum.at(after, end, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


class Blocks:
    """Splits rotated directions of ``size`` components into blocks, at most ``most`` and none narrower than ``narrowest``.

    ``share`` is the squared distance that two directions with a cosine of ``cosine`` keep to in one block at least."""

    def __init__(self, size: int, cosine: float, most: int = 4, narrowest: int = 16):
        self.size = 1 << (size - 1).bit_length()
        self.width = min(self.size, max(narrowest, self.size // most))
        self.count = self.size // self.width
        self.share = (2 - 2 * cosine) / self.count + 1e-9
        self.signs = np.random.default_rng(0).choice([-1.0, 1.0], (2, self.size))

    def rotated(self, x: np.ndarray) -> np.ndarray:
        """The directions ``x`` after random changes of sign and Hadamard transforms, as (row, block, component).

        Only sums of two components are taken, so a row comes out the same to the last bit in any batch."""
        x = np.pad(x, ((0, 0), (0, self.size - x.shape[1])))
        for signs in self.signs:
            x, half = x * signs, 1
            while half < self.size:
                pairs = x.reshape(len(x), self.size // (2 * half), 2, half)
                x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
                half *= 2
            x = x.reshape(len(x), self.size) / np.sqrt(self.size)
        return x.reshape(len(x), self.count, self.width)

    def landmarks(self, sample: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each block up to ``wanted`` landmarks from rotated directions. None lies within reach of another, so that a
        large group of near copies has only one."""
        marks = []
        for b in range(self.count):
            x = sample[:, b]
            free, kept = np.ones(len(x), bool), []
            for i in range(len(x)):
                if free[i] and len(kept) < wanted:
                    kept.append(i)
                    free &= ((x - x[i]) ** 2).sum(axis=1) > self.share
            marks.append(x[kept])
        return marks

    def cells(self, x: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The home cell of each row of one block, and a mask of the cells where it is compared: its home, and those where one
        within reach can be at home. Of two cells, one visits the other, so that a pair meets in one cell only."""
        far = squared_distances(x, marks)
        home = far.argmin(axis=1)
        cell = np.arange(len(marks))
        between = np.sqrt(np.maximum(squared_distances(marks, marks), 0))[home]
        beyond = far - far[np.arange(len(x)), home][:, None]
        visits = (cell < home[:, None]) == ((cell + home[:, None]) % 2 == 1)
        return home, (cell == home[:, None]) | (visits & (beyond <= 2 * np.sqrt(self.share) * between + 1e-9))

    def candidates(self, x: np.ndarray, y: np.ndarray, block: int):
        """Row numbers (a, b) of the pairs of rotated ``x`` and ``y`` for which ``block`` is the first within its share, in
        several pieces. Single precision finds all that may be, and double precision decides."""
        a, b = x[:, block].astype(np.float32), y[:, block].astype(np.float32)
        ones = lambda rows: np.ones((len(rows), 1), np.float32)
        squares = lambda rows: (rows * rows).sum(axis=1, keepdims=True)
        a, b = np.hstack([a, squares(a), ones(a)]), np.hstack([-2 * b, ones(b), squares(b)]).T
        most = np.float32(self.share + (self.width + 8) * 2.0**-21)
        x, y = x[:, : block + 1], y[:, : block + 1]
        tiles = [(i, j) for i in range(0, a.shape[0], 256) for j in range(0, b.shape[1], 2048)]  # small enough for the cache
        for i, j in tiles:
            tile = a[i : i + 256] @ b[:, j : j + 2048] <= most
            near = np.flatnonzero(tile)
            for k in range(0, len(near), 1 << 14):
                p, q = np.divmod(near[k : k + (1 << 14)], tile.shape[1])
                p, q = p + i, q + j
                apart = (x[p] - y[q]) ** 2
                total = apart[:, :, 0].copy()
                for c in range(1, self.width):  # one by one, so that a pair has the same sums wherever it is met
                    total += apart[:, :, c]
                within = total <= self.share
                first = within[:, block] & ~within[:, :block].any(axis=1)
                yield p[first], q[first]


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """(key, n_links, component_id) for every row with a key: how many other rows have a cosine of at least ``cosine`` with it,
    and the smallest key reachable by such links.

    Vectors that are NULL, zero, of unusual length or hold a NULL or non-finite component are linked with nothing. Equal
    vectors are compared once and count as often as they come."""
    rows = stored(usable(vectors, key, vector), "vectors")
    groups = rows.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    distinct = stored(groups.select(F.col("first").alias("id"), "n", "vector"), "distinct-vectors")
    kind = rows.schema["id"].dataType.simpleString()
    wanted = min(CELLS, max(1, distinct.count() // PART_ROWS))
    drawn = distinct.orderBy(F.xxhash64("id"), "id").limit(4 * wanted).select("vector").toArrow()
    sample = directions(drawn.column(0))
    blocks = Blocks(sample.shape[1], cosine)
    marks = blocks.landmarks(blocks.rotated(sample), wanted)

    @arrow_udf("array<struct<block:int,home:int,cell:int>>")
    def cells_of(column: pa.Array) -> pa.Array:
        """The cells of all blocks in which a vector is compared."""
        rows, visits = [np.zeros(0, int)], [np.zeros((0, 3), int)]
        x = directions(column)
        for i in range(0, len(column), 1024):
            some = blocks.rotated(x[i : i + 1024])
            for b in range(blocks.count):
                home, met = blocks.cells(some[:, b], marks[b])
                row, cell = np.nonzero(met)
                rows.append(row + i)
                visits.append(np.column_stack([np.full(len(row), b), home[row], cell]))
        row, visit = np.concatenate(rows), np.concatenate(visits).astype(np.int32)
        visit = visit[np.argsort(row, kind="stable")]
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(column)))]).astype(np.int32)
        structs = pa.StructArray.from_arrays([pa.array(visit[:, i].copy()) for i in range(3)], ["block", "home", "cell"])
        return pa.ListArray.from_arrays(ends, structs)

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        guest, home = np.asarray(group["guest"].combine_chunks().cast("int8")) == 1, np.asarray(group["home"])
        x, n = directions(group["vector"]), np.asarray(group["n"])
        hosts, guests = np.flatnonzero(~guest), np.flatnonzero(guest)
        turned, same = blocks.rotated(x), np.asarray(group["id"].combine_chunks().dictionary_encode().indices)
        links, root, met = np.zeros(len(x)), np.arange(len(x)), np.zeros(len(x), bool)
        for a, b in blocks.candidates(turned[hosts], turned[guests], group["block"][0].as_py()):
            a, b = hosts[a], guests[b]
            linked = (same[a] != same[b]) & ((x[a] * x[b]).sum(axis=1) >= cosine)
            if not linked.any():
                continue
            a, b = a[linked], b[linked]
            # Two that are at home here meet twice, each time with the other as the guest.
            links += np.bincount(a, n[b], len(x)) + np.bincount(b, n[a] * (home[a] != home[b]), len(x))
            met[a] = met[b] = True
            a, b = root[a], root[b]
            if (a != b).any():
                root = smallest_reachable(len(x), a[a != b], b[a != b])[root]
        ids = group["id"]
        return pa.table({"id": ids.filter(pa.array(met)), "near": ids.take(root[met]), "links": links[met].astype(np.int64)})

    if not len(sample):
        found = rows.select("id", F.col("id").alias("near"), F.lit(0).cast("long").alias("links"))
    else:
        placed = stored(distinct.withColumn("visits", cells_of("vector")), "cells")
        guests = placed.select("id", "n", "vector", F.inline("visits")).withColumn("guest", F.lit(True))
        hosts = guests.where("home = cell").withColumn("guest", F.lit(False))
        count = lambda side, name: side.groupBy("block", "cell").agg(parts(F.count("*"), PART_ROWS).alias(name))
        sizes = stored(count(hosts, "host_parts").join(count(guests, "guest_parts"), ["block", "cell"]), "cell-sizes")
        every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
        own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
        columns, place = ["id", "n", "vector", "home", "guest", "block", "cell"], ["block", "cell"]
        hosts = hosts.join(sizes, place).select(*columns, own("host_parts").alias("host_part"), every("guest_parts").alias("guest_part"))
        guests = guests.join(sizes, place).select(*columns, every("host_parts").alias("host_part"), own("guest_parts").alias("guest_part"))
        groups = hosts.unionByName(guests).groupBy("block", "cell", "host_part", "guest_part")
        found = groups.applyInArrow(compare, f"id {kind}, near {kind}, links long")
    found = stored(found, "vector-links")
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "id")
    classes = distinct.join(totals, "id", "left").join(reached, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"), "id", "n"
    )
    classes = stored(classes, "vector-classes")
    single = classes.where("n = 1").select("id", "n_links", "component_id")
    several = rows.join(classes.where("n > 1").drop("id", "n"), "vector").select("id", "n_links", "component_id")
    alone = vectors.select(F.col(key).alias("id")).where(F.col("id").isNotNull()).exceptAll(rows.select("id"))
    alone = alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return single.union(several).union(alone).withColumnRenamed("id", key)
