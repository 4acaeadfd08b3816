"""Input tables, always read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.schema import REVIEWS, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known tables (``reviews``, ``review_lines``, ``product_meta``,
    ``lookup_responses``, ``name_cache``) stored as Parquet under ``data_dir``."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; known: {', '.join(sorted(TABLES))}")
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def path_is_missing(err: Exception) -> bool:
    """Whether a read failed because nothing was ever written to its path."""
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, value): the lines of JSON files as they are. In a folder split by ``file_name=<name>``, that is the name of
    each file; otherwise it is its path."""
    lines = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file_name").cast("string") if "file_name" in lines.columns else F.col("_metadata.file_path")
    return lines.select(name.alias("file_name"), "value")


def read_reviews(
    spark: SparkSession, path: str, format: str = "parquet", schema: StructType | None = REVIEWS
) -> DataFrame:
    """Raw reviews from Parquet or JSON lines at any Hadoop path.

    With the declared schema (the default) there is no inference pass and a
    malformed JSON line becomes a row of NULLs, which preparation then drops.
    ``schema=None`` lets Spark infer the schema, at the cost of a full pass.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if format == "json":
        return reader.json(path)
    if format == "parquet":
        return reader.parquet(path)
    raise ValueError("format must be 'parquet' or 'json'")
