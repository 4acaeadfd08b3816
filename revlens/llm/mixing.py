"""Mix sources by temperature: flatten their token shares, then repeat blocks of documents to match.

Every source's share of the tokens is raised to a common exponent: 1 keeps the
mix as it is, 0 gives all sources the same weight. The exponent is found by repeated
bisection, so that the weights reach a wanted entropy or no document repeats too often.
Everything is DataFrame work: what is brought to the driver are sums over all sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.work_tables import stored, unused

#: Documents of a source are dealt to so many blocks, which are repeated as a
#: whole; a source meets its budget to about one part in so many.
BLOCKS = 1024
#: Exponents tried at once, and how often the interval between two of them is taken anew.
TRIED, ROUNDS = 33, 4


def token_estimate(text: Column) -> Column:
    """About one token for four bytes; at least 1, so that empty documents keep their place."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1))


def mixing_exponent(sources: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent, from 0 to 1, for ``sources`` (tokens), given one of two targets.

    ``entropy`` is the wanted entropy of the weights as a share of that of equal weights: the largest exponent that reaches
    it. ``max_repeats`` limits how often a document may come for each time that those of the least repeated source come: the smallest exponent that keeps it. Where no exponent
    between 0 and 1 meets the target, the nearest end is returned; without sources, 1."""
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    total = sources.agg(F.sum("tokens").alias("n"), F.count("*").alias("sources")).first()
    if not total["n"] or total["sources"] < 2:
        return 1.0
    share = F.col("tokens") / F.lit(total["n"])
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / (TRIED - 1)
        tried = sources.select(share.alias("p"), F.explode(F.array(*[F.lit(low + i * step) for i in range(TRIED)])).alias("a"))
        power = F.pow("p", F.col("a"))
        sums = tried.groupBy("a").agg(
            F.sum(power).alias("z"),
            F.sum(power * F.col("a") * F.log("p")).alias("plogp"),
            (F.max(F.pow("p", F.col("a") - 1)) / F.min(F.pow("p", F.col("a") - 1))).alias("repeats"),
        )
        spread = (F.log("z") - F.col("plogp") / F.col("z")) / F.log(F.lit(float(total["sources"])))
        flat = (spread >= entropy) if entropy is not None else (F.col("repeats") > max_repeats)
        edge = sums.agg(F.max(F.when(flat, F.col("a"))).alias("flat"), F.min(F.when(~flat, F.col("a"))).alias("steep")).first()
        if edge["flat"] is None or edge["steep"] is None:
            return low if edge["flat"] is None else high
        low, high = edge["flat"], edge["steep"]
    return low if entropy is not None else high


def mixed(
    documents: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
    text: str = "text",
    entropy: float | None = None,
    max_repeats: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """``documents`` mixed to their temperature weights, with ``mix_pass`` (0 for a document's first copy) and ``mix_place``.

    The budget is the smallest that uses all of every source: each document comes at least once, those of sources that gain weight come again.
    In every pass over a source its blocks are in a new order; a last pass that the budget ends takes the first blocks. Ordering by
    ``mix_place`` (0 to 1) gives an even mix throughout. A NULL source is a source of its own; documents with a NULL key share a block. ``tokens`` defaults to an estimate from the length of ``text``."""
    n = F.coalesce(tokens if tokens is not None else token_estimate(F.col(text)), F.lit(1)).cast("long")
    block = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(BLOCKS))
    sizes = documents.select(F.col(source).alias("_source"), block.alias("_block"), n.alias("_n"))
    blocks = stored(sizes.groupBy("_source", "_block").agg(F.sum("_n").alias("tokens")), "mix-blocks")
    sources = stored(blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    exponent = mixing_exponent(sources, entropy, max_repeats)
    least = sources.agg(F.min(F.pow("tokens", F.lit(exponent - 1))).alias("x")).first()["x"] or 1.0
    passes = F.pow("tokens", F.lit(exponent - 1)) / F.lit(least)
    wanted = sources.select(F.col("_source").alias("_own"), F.round(passes, 9).alias("_passes"), F.col("tokens").alias("_all"))
    plan = blocks.join(wanted, F.col("_source").eqNullSafe(F.col("_own"))).drop("_own")
    plan = plan.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.ceil("_passes").cast("int") - 1)))
    order = Window.partitionBy("_source", "_pass").orderBy(F.xxhash64("_block", "_pass", F.lit(seed)), "_block")
    before = F.sum("tokens").over(order) - F.col("tokens")
    plan = plan.withColumn("_at", F.col("_pass") + before / F.col("_all")).where(F.col("_at") < F.col("_passes"))
    own, of = unused(documents, "own"), unused(documents, "of")
    place = plan.select(
        F.col("_source").alias(own), F.col("_block").alias(of), F.col("_pass").alias("mix_pass"), (F.col("_at") / F.col("_passes")).alias("mix_place")
    )
    same = F.col(source).eqNullSafe(F.col(own)) & (block == F.col(of))
    return documents.drop("mix_pass", "mix_place").join(stored(place, "mix-plan"), same).drop(own, of)
