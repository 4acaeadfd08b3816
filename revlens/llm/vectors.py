"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that can be compared: with a key, at least one component other than zero, all finite, and as
    many of them as most rows have (the smaller number among equals)."""
    x = F.col(vector)
    rows = vectors.select(F.col(key).alias("id"), x.alias("vector")).where(F.col("id").isNotNull() & (F.size(x) > 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    finite = F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return rows.where((F.size("vector") == (usual["size"] if usual else 0)) & finite & F.exists("vector", lambda c: c != 0))


def directions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Usable vectors as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not len(vectors):
        return np.zeros((0, 1))
    rows = np.asarray(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def landmarks(vectors: DataFrame, most: int, rows_each: int, near: float = 0.7) -> np.ndarray:
    """Up to ``most`` directions spread over ``vectors`` (id, vector), about one for ``rows_each`` rows.

    They are taken from a sample of at most 4 * ``most`` rows, drawn by a hash of the id. One whose cosine
    with an earlier one is ``near`` or more is passed over, so that a large group of near copies has only one."""
    wanted = min(most, max(1, vectors.count() // rows_each))
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(4 * wanted).select("vector").toArrow()
    sample = directions(drawn.column(0))
    free, kept = np.ones(len(sample), bool), []
    for i in range(len(sample)):
        if free[i] and len(kept) < wanted:
            kept.append(i)
            free &= sample @ sample[i] < near
    return sample[kept]


def parts(rows: Column, most: int) -> Column:
    """In how many parts to split so many rows."""
    return F.ceil(rows / F.lit(most)).cast("int")
