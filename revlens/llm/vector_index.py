"""Approximate nearest neighbours from balanced posting lists.

Vectors are listed under their nearest centroids; those near a boundary are
in several lists. A query finds its closest centroids by walking a graph that links each centroid with its neighbours, and searches
all lists whose centroid is not much farther away than the closest one. The closest list is searched first, and the others then return only
what is at least as near as the neighbours found there. Long lists are split into parts of
bounded size that are searched side by side.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from revlens.llm.vectors import directions, landmarks, parts, usable
from revlens.llm.work_tables import stored

PART_ROWS = 8192


class Centroids:
    """Centroids in memory and the graph that links each with its nearest neighbours, both ways."""

    def __init__(self, points: np.ndarray, links: int = 16):
        self.points = points
        near = np.argsort(-(points @ points.T), axis=1)[:, 1 : links + 1]
        both: list[set[int]] = [set(row) for row in near.tolist()]
        for i, row in enumerate(near.tolist()):
            for j in row:
                both[j].add(i)
        self.near = [np.array(sorted(row), int) for row in both]
        self.entries = np.arange(0, len(points), max(1, len(points) // 16))

    def within(self, x: np.ndarray, ratio: float, beam: int = 8) -> list[int]:
        """The centroids found whose distance is at most ``ratio`` times that of the closest, by distance."""
        seen = np.zeros(len(self.points), bool)
        waiting: list[tuple[float, int]] = []
        closest: list[float] = []  # negative distances of the ``beam`` closest
        reached = []
        new = self.entries
        while True:
            seen[new] = True
            for away, i in zip(np.sqrt(np.maximum(0, 2 - 2 * self.points[new] @ x)).tolist(), new.tolist(), strict=True):
                heapq.heappush(waiting, (away, i))
                reached.append((away, i))
                heapq.heappush(closest, -away)
                if len(closest) > beam:
                    heapq.heappop(closest)
            if not waiting:
                break
            away, i = heapq.heappop(waiting)
            if away > max(-closest[0], -max(closest) * ratio):
                break
            new = self.near[i][~seen[self.near[i]]]
        limit = min(reached)[0] * ratio + 1e-9
        return [i for away, i in sorted(reached) if away <= limit]


def centroids(vectors: DataFrame, most: int = 1024, rows_each: int = 200, sample_rows: int = 20_000) -> np.ndarray:
    """Centroids by k-means over at most ``sample_rows`` vectors drawn by a hash of the id, one for ``rows_each`` vectors and at most ``most``."""
    points = landmarks(vectors, most, rows_each)
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    sample = directions(drawn.column(0))
    for _ in range(8 if len(sample) else 0):
        own = (sample @ points.T).argmax(axis=1)
        sums = np.zeros_like(points)
        np.add.at(sums, own, sample)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        points = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), points)
    return points


def nearest(
    vectors: DataFrame,
    queries: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    copies: int = 4,
    boundary: float = 1.25,
    ratio: float = 1.25,
) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` nearest rows found, by cosine, for each row where ``queries``, a condition
    on the column ``id``, holds.

    All rows are indexed: under the closest centroid and up to ``copies`` - 1 others within ``boundary`` times its distance.
    ``ratio`` selects the lists to search in the same way, and further ones follow until they hold ``k`` other rows. Ties go to the
    smaller key. Rows that repeat a key count once, and none is its own neighbour. Vectors that are NULL,
    zero, of unusual length or hold a NULL or non-finite component take no part."""
    rows = stored(usable(vectors, key, vector), "vectors")
    kind = rows.schema["id"].dataType.simpleString()
    points = centroids(rows)

    @arrow_udf("array<int>")
    def lists_of(column: pa.Array) -> pa.Array:
        out = []
        for first in range(0, len(column), 4096):
            cosine = directions(column.slice(first, 4096)) @ points.T
            top = np.argsort(-cosine, axis=1, kind="stable")[:, :copies]
            away = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(cosine, top, 1)))
            out += [t[a <= a[0] * boundary].tolist() for t, a in zip(top, away, strict=True)]
        return pa.array(out, pa.list_(pa.int32()))

    listed = stored(rows.select("*", F.explode(lists_of("vector")).alias("list")), "posting-lists")
    sizes = {r["list"]: r["n"] for r in listed.groupBy("list").agg(F.countDistinct("id").alias("n")).collect()}  # a row a list

    @arrow_udf("array<int>")
    def lists_for(column: pa.Array) -> pa.Array:
        graph, out = Centroids(points), []
        for x in directions(column):
            chosen = graph.within(x, ratio)
            held = sum(sizes.get(i, 0) for i in chosen)
            if held < (k + 1) * copies:
                for i in np.argsort(-(points @ x), kind="stable").tolist():
                    if i not in chosen and held < (k + 1) * copies:
                        chosen.append(i)
                        held += sizes.get(i, 0)
            out.append(chosen)
        return pa.array(out, pa.list_(pa.int32()))

    def search(group: pa.Table) -> pa.Table:
        asked, least_of = np.asarray(group["asked"]), np.asarray(group["least"])
        ids = np.asarray(group["id"])
        x = directions(group["vector"])
        ask, own = np.flatnonzero(asked), np.flatnonzero(~asked)
        own = own[np.unique(ids[own], return_index=True)[1]]  # by id, each once
        found = []
        for i in range(0, len(ask) if len(own) else 0, 512):
            some = ask[i : i + 512]
            cosine = x[some] @ x[own].T
            cosine[ids[some][:, None] == ids[own]] = -2
            least = np.partition(cosine, max(0, len(own) - k), axis=1)[:, max(0, len(own) - k)]
            least = np.maximum(least, least_of[some])
            a, b = np.nonzero(cosine >= np.maximum(least, -1.5)[:, None] - 1e-12)
            score = (x[some[a]] * x[own[b]]).sum(axis=1)  # the same for equal vectors, unlike a product of matrices
            order = np.lexsort((b, -score, a))
            a, b, score = a[order], b[order], score[order]
            top = np.arange(len(a)) - np.searchsorted(a, a) < k
            found.append((ids[some[a[top]]], ids[own[b[top]]], score[top]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [ids[:0], ids[:0], np.zeros(0)]
        return pa.table(columns, ["query_id", "neighbour", "score"])

    questions = rows.where(queries).dropDuplicates(["id"])
    if not len(points):
        near = rows.select(F.col("id").alias("query_id"), F.col("id").alias("neighbour"), F.lit(0.0).alias("score"))
    else:
        one = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        columns = ["id", "vector", "list", "least"]

        def searched(sought: DataFrame) -> DataFrame:
            """What the queries ``sought`` (id, vector, list, least) find in their lists, none farther than ``least``."""
            shape = listed.groupBy("list").agg(parts(F.count("*"), PART_ROWS).alias("parts"))
            shape = stored(shape.join(sought.groupBy("list").agg(parts(F.count("*"), PART_ROWS).alias("turns")), "list"), "list-parts")
            base = listed.withColumn("least", F.lit(-2.0)).join(shape, "list").select(*columns, F.lit(False).alias("asked"), one("parts").alias("part"), every("turns").alias("turn"))
            asked = sought.join(shape, "list").select(*columns, F.lit(True).alias("asked"), every("parts").alias("part"), one("turns").alias("turn"))
            found = base.union(asked).groupBy("list", "part", "turn").applyInArrow(search, f"query_id {kind}, neighbour {kind}, score double")
            return stored(found, "neighbours")

        sought = stored(questions.select("*", F.posexplode(lists_for("vector")).alias("place", "list")), "searches")
        first = searched(sought.where("place = 0").select("id", "vector", "list", F.lit(-2.0).alias("least")))
        # The k-th score so far, or none if fewer neighbours were found.
        own = F.slice(F.sort_array(F.collect_set(F.struct("score", "neighbour")), False), k, 1)["score"]
        limits = first.groupBy(F.col("query_id").alias("id")).agg(F.coalesce(F.get(own, F.lit(0)), F.lit(-2.0)).alias("least"))
        rest = sought.where("place > 0").join(limits, "id", "left").withColumn("least", F.coalesce("least", F.lit(-2.0)))
        near = first.union(searched(stored(rest.select(*columns), "searches")))
    near = near.groupBy("query_id", "neighbour").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("neighbour").alias(key), "score")
