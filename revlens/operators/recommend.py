"""Suggest products to reviewers, learned from everybody's ratings.

A rating is taken apart into the general mean, what a product gets above it, what a reviewer gives above that, and a rest that
matrix factorisation explains by a few hidden properties of products and tastes of reviewers.

Scoring every reviewer with every product would grow with the square of the data. Instead, reviewers form a few taste
groups, each with one list of all products in the order of its mean taste. A reviewer who knows ``n`` products is scored against the first ``n`` and some more of the group's
list: enough are new to them however many they know, and the work grows with the number of reviews.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.numbering import numbered
from revlens.session import stored

#: Hidden properties; reviewers are grouped by the signs of the first few.
PROPERTIES = 8
SIGNS = 4
#: The first places of each list are broadcast; only reviewers who know many products need later ones.
HEAD = 60
#: As many products more than necessary are scored for each reviewer.
CHOICE = 20
#: So many reviews with the mean rating are added to every product's and every reviewer's own.
CAUTION = 5
LOWEST, HIGHEST = 1.0, 5.0


def _dot(a: Column, b: Column) -> Column:
    return reduce(add, [F.get(a, F.lit(i)) * F.get(b, F.lit(i)) for i in range(PROPERTIES)])


def _known(reviews: DataFrame) -> DataFrame:
    """(reviewerID, asin, rating): each pair once with its mean rating, within the scale."""
    rows = reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull() & F.col("overall").isNotNull())
    value = F.when(~F.isnan("overall"), F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), "overall")))
    return rows.groupBy("reviewerID", "asin").agg(F.avg(value).alias("rating"))


def _model(pairs: DataFrame, seed: int) -> tuple[float, DataFrame, DataFrame, DataFrame]:
    """The mean rating, reviewers (u, reviewerID, known, lean, taste), products (i, asin, lean, nature), and pairs (u, i) that are known."""
    mean = pairs.agg(F.avg("rating")).first()[0] or (LOWEST + HIGHEST) / 2
    rated = F.coalesce("rating", F.lit(mean))
    lean = lambda value: F.sum(value) / (F.count("*") + CAUTION)
    products = numbered(pairs.groupBy("asin").agg(lean(rated - mean).alias("lean")), ["asin"], name="i")
    products = products.withColumn("i", F.col("i").cast("int"))
    rest = rated - mean - F.col("lean")
    matched = stored(pairs.join(products, "asin").select("reviewerID", "i", rest.alias("rest")), "ratings")
    reviewers = numbered(matched.groupBy("reviewerID").agg(F.count("*").alias("known"), lean(F.col("rest")).alias("lean")), ["reviewerID"], name="u")
    reviewers = reviewers.withColumn("u", F.col("u").cast("int"))
    matched = stored(matched.join(reviewers, "reviewerID").select("u", "i", (F.col("rest") - F.col("lean")).cast("float").alias("rest")), "rests")

    blocks = max(10, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    als = ALS(rank=PROPERTIES, maxIter=5, regParam=0.1, userCol="u", itemCol="i", ratingCol="rest", numUserBlocks=blocks, numItemBlocks=blocks, seed=seed)
    found = als.fit(matched)
    none = F.array_repeat(F.lit(0.0).cast("float"), PROPERTIES)
    features = lambda table, key, name: table.select(F.col("id").alias(key), F.col("features").alias(name))
    reviewers = reviewers.join(features(found.userFactors, "u", "taste"), "u", "left").withColumn("taste", F.coalesce("taste", none))
    products = products.join(features(found.itemFactors, "i", "nature"), "i", "left").withColumn("nature", F.coalesce("nature", none))
    return mean, stored(reviewers, "reviewers"), stored(products, "products"), matched.select("u", "i")


def product_recommendations(reviews: DataFrame, each: int = 10, seed: int = 7) -> DataFrame:
    """(reviewerID, rank, asin, predicted_rating): for every reviewer the ``each`` best products among those scored that they have not reviewed,
    or all that are left if there are fewer. The prediction stays within the scale of 1 to 5 stars.

    Rows without a reviewer, a product or a rating are left out. Repeated reviews count once with their mean. There can be 2 ** 31 reviewers and as many products."""
    pairs = stored(_known(reviews), "known-pairs")
    if pairs.isEmpty():
        return pairs.select("reviewerID", F.lit(0).alias("rank"), "asin", F.col("rating").alias("predicted_rating"))
    mean, reviewers, products, known = _model(pairs, seed)

    sign = [F.when(F.get("taste", F.lit(i)) > 0, 1 << i).otherwise(0) for i in range(SIGNS)]
    reviewers = reviewers.withColumn("group", reduce(add, sign)).withColumn("scored", F.col("known") + each + CHOICE)
    tastes = reviewers.groupBy("group").agg(F.array(*(F.avg(F.get("taste", F.lit(i))) for i in range(PROPERTIES))).alias("shared")).collect()  # at most 2 ** SIGNS rows
    groups = F.array(*(F.struct(F.lit(r["group"]).alias("group"), F.array(*map(F.lit, r["shared"])).alias("shared")) for r in tastes))
    listed = products.withColumn("g", F.explode(groups)).select("i", "asin", "lean", "nature", "g.group", (-F.col("lean") - _dot(F.col("nature"), F.col("g.shared"))).alias("back"))
    lists = stored(numbered(listed, ["back", "i"], within=["group"], name="place").drop("back"), "product-lists")

    product = ["place", "i", "asin", "lean", "nature"]
    heads = lists.where(F.col("place") < HEAD).groupBy("group").agg(F.sort_array(F.collect_list(F.struct(*product))).alias("head"))
    score = F.lit(mean) + F.col("own") + F.col("p.lean") + _dot(F.col("taste"), F.col("p.nature"))
    result = ["u", "reviewerID", "p.i", "p.asin", score.alias("score")]
    people = reviewers.withColumnRenamed("lean", "own")
    first = people.join(F.broadcast(heads), "group").withColumn("p", F.explode(F.slice("head", F.lit(1), F.least("scored", F.lit(HEAD)).cast("int"))))
    later = people.where(F.col("scored") > HEAD).withColumn("place", F.explode(F.sequence(F.lit(HEAD).cast("long"), F.col("scored") - 1)))
    later = later.join(lists.where(F.col("place") >= HEAD).select("group", "place", F.struct(*product).alias("p")), ["group", "place"])
    new = first.select(*result).union(later.select(*result)).join(known, ["u", "i"], "left_anti")

    rank = F.row_number().over(Window.partitionBy("u").orderBy(F.desc("score"), "asin"))
    within = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), "score"))
    return new.withColumn("rank", rank).where(F.col("rank") <= each).select("reviewerID", "rank", "asin", within.alias("predicted_rating"))
