"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns what goes on; :func:`run` stores the result of each in
the cluster's shared folder, so that a lost executor doesn't set the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import language, mixing, packing, secret_scan, similar_texts
from revlens.llm.work_tables import stored, unused


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told, as they have no letter, and gives all others the language found by
    the profiles of the labelled ones, which mends wrong labels. Without any labelled document nothing is known, and all stay."""
    profiles = stored(language.language_profiles(docs), "language-profiles")
    if profiles.isEmpty():
        return docs
    own = unused(docs, "found")
    found = docs.withColumn(own, language.language_of(F.col("text"), profiles)["lang"])
    return found.where(F.col(own) != language.UNKNOWN).withColumn("lang", F.col(own)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that shares four fifths of its five-word
    sequences, once if its row is repeated. Documents without words or without an id have no copies and stay.
    Different texts under one id are different documents."""
    digest = F.coalesce(F.md5("text"), F.lit(""))
    texts = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(digest).alias("a"), F.max(digest).alias("b"))
    unique = texts.where("a <> b").isEmpty()
    named = F.col("doc_id") if unique else F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", digest.alias("digest")))
    row = unused(docs, "row")
    rows = docs.withColumn(row, named)
    groups = stored(similar_texts.similar_texts(rows, key=row, width=5, percent=80), "text-groups")
    left = rows.join(groups.where(F.col(row) != F.col("component_id")).select(row).distinct(), row, "left_anti")
    again = stored(groups.groupBy(row).count().where("count > 1").select(row), "repeated-rows")
    once = left.join(again, row, "left_semi").dropDuplicates([row])
    return left.join(again, row, "left_anti").unionByName(once).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in place of every credential; all documents stay."""
    findings = unused(docs, "findings")
    found = secret_scan.find_secrets(docs, findings=findings)
    text = secret_scan.redacted(F.col("text"), F.col(findings))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources, up to three times, for a more even mix; every document stays."""
    return mixing.mixed(docs, max_repeats=3.0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids and their places in sequences of 1024."""
    return packing.pack_texts(docs, keep_ids=True)


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
