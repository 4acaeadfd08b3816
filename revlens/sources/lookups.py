"""Product-name records as files: UTF-8 JSON lines, a JSON array, or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schema import NAME_RECORDS

# Microsecond timestamps, so record times survive a round trip exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_name_records(spark: SparkSession, path: str, format: str = "json") -> DataFrame:
    """Name records with a declared schema.

    ``format='json'`` reads JSON lines; ``format='json_array'`` reads files
    holding one JSON array of record objects each; ``format='parquet'``
    reads Parquet. A missing ``fetched_at`` is NULL.
    """
    reader = spark.read.schema(NAME_RECORDS).option("timestampFormat", TIMESTAMP_FORMAT)
    if format == "json":
        return reader.json(path)
    if format == "json_array":
        return reader.option("multiLine", True).json(path)
    if format == "parquet":
        return spark.read.schema(NAME_RECORDS).parquet(path)
    raise ValueError("format must be 'json', 'json_array' or 'parquet'")


def write_name_records(df: DataFrame, path: str, format: str = "json") -> None:
    """Writes name records to a new ``path`` as UTF-8 JSON lines or Parquet;
    non-ASCII names are written as they are, not escaped."""
    cols = [c for c in NAME_RECORDS.names if c in df.columns]
    out = df.select(*cols)
    if format == "json":
        out.write.mode("errorifexists").option("encoding", "UTF-8").option(
            "timestampFormat", TIMESTAMP_FORMAT
        ).json(path)
    elif format == "parquet":
        out.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError("format must be 'json' or 'parquet'")


def name_records_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same records (as multisets)."""
    cols = [F.col(c) for c in NAME_RECORDS.names]
    return a.select(*cols).exceptAll(b.select(*cols)).isEmpty() and b.select(*cols).exceptAll(
        a.select(*cols)
    ).isEmpty()
