"""Joins of a large, possibly skewed fact table to per-key lookup rows.

A product may hold a third of all reviews. A plain shuffle join sends all
of that product's rows to one task. Here the lookup side carries, per key,
the number of fact rows it will meet (known from an earlier aggregation),
so the hot keys can be picked out exactly:

* keys with more than ``hot_rows`` fact rows are joined map-side against a
  broadcast of their lookup rows. At most ``fact rows / hot_rows`` keys can
  exceed the threshold, which bounds the broadcast by the data size;
* all other keys go through a normal shuffle join in which no key carries
  more than ``hot_rows`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fact rows above which a key is joined map-side; with 10^12 fact rows at most
# 10^6 lookup rows qualify.
HOT_ROWS = 1_000_000


def join_weighted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    weight: str,
    hot_rows: int = HOT_ROWS,
    wanted: Column | None = None,
) -> DataFrame:
    """Inner join of ``facts`` to ``lookup`` (unique on ``keys``).

    ``wanted`` restricts the result to some rows of ``lookup``. Give it here rather than filter ``lookup`` first: then facts with a
    hot key that isn't wanted are dropped before the shuffle too.

    ``weight`` is the lookup column holding each key's fact-row count; it is
    dropped from the result.
    """
    hot = lookup.where(F.col(weight) > hot_rows).drop(weight)
    cold = lookup.where(F.col(weight) <= hot_rows).drop(weight)
    cold_facts = facts.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    if wanted is not None:
        hot, cold = hot.where(wanted), cold.where(wanted)
    hot_part = facts.join(F.broadcast(hot), keys)
    return hot_part.unionByName(cold_facts.join(cold, keys))
