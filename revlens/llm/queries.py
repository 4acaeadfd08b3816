"""The operators over the tables of a folder: each job takes (spark, folder of <table>.parquet)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    dialogues,
    language,
    license_scan,
    mixing,
    packing,
    secret_scan,
    similar_texts,
    similar_vectors,
    vector_index,
    warc,
    word_pieces,
)
from revlens.llm.work_tables import stored
from revlens.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many credentials of each base kind it holds, a digest of where, and all findings as text."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [r.kind for r in secret_scan.BASE_RULES]

    def joined(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kept = F.filter("findings", lambda f: f["kind"].isin(base))
    digest = F.sha2(joined(kept), 256).alias("base_sha256")
    return found.select("doc_id", *map(number, base), digest, joined(F.col("findings")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to compressed web archives, repeated pages as revisits, and lists the records read back."""
    pages = warc.with_first_copy(table(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id", "html")
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c))  # records are named for their page
    records = pages.select(name("page_id").alias("record_id"), "url", F.col("html").alias("payload"), name("first_copy").alias("refers_to"))
    archives = stored(warc.write_archives(records, fresh_dir(spark, "archives")), "archive-list")
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(archives, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )


def held_out() -> Column:
    """A fifth of the documents, by a hash of their id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = stored(language.language_profiles(documents.where(~held_out())), "language-profiles")
    found = documents.select("doc_id", held_out().alias("held_out"), language.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by temperature so that none comes more than three times as often as another."""
    documents = table(spark, data_dir, "documents").select("doc_id", "source", mixing.token_estimate(F.col("text")).alias("tokens"))
    return mixing.mixed(documents, tokens=F.col("tokens"), max_repeats=3.0)


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many word pieces each document has."""
    counted = word_pieces.piece_count("text", word_pieces.sentence_piece_counter())
    return table(spark, data_dir, "documents").select("doc_id", counted.alias("n_pieces"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its speakers, with the spans to learn."""
    return dialogues.perspectives(table(spark, data_dir, "conversations"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 tokens."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_texts(documents)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by sharing nine tenths of their three-word sequences."""
    return similar_texts.similar_texts(table(spark, data_dir, "documents"), width=3, percent=90)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more; one of each component is kept."""
    found = similar_vectors.similar_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vector_index.nearest(table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, where phrases that name a license stand, and the licenses found by phrases and by copied notices."""
    found = license_scan.find_notices(table(spark, data_dir, "documents"))
    phrases = F.filter("notices", lambda n: n["exact"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first_word"]).cast("long").alias("first_word"),
        F.array_max(phrases["first_word"]).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)).alias("score"),
    )
