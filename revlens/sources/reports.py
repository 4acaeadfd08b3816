"""Stored reports: headed CSV folders read back with their declared schema.

A run writes every report into a fresh run folder and, once all of them
have committed, a ``_published`` marker listing them. Readers only accept
runs that carry the marker, so a half-written run is never served.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.rankings import check_limit

# What an empty text in quotes is read as, to tell it from NULL, which has no quotes.
EMPTY = "\u0001"

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
MARKER = "_published"
MARKER_SCHEMA = T.StructType(
    [T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def _options(writer_or_reader):
    """Texts come back exactly as they were: blanks at their ends and line breaks are kept, and quotes are doubled."""
    return writer_or_reader.options(
        header=True,
        timestampFormat=TIMESTAMP_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        escape='"',
        lineSep="\n",
    )


def write_report(df: DataFrame, path: str, single_file: bool = False, format: str = "csv") -> None:
    """Writes a report folder at a new ``path`` (never over an existing one):
    headed CSV by default, or Parquet or JSON lines.

    Rows keep the frame's order: parts are numbered in order and, with
    ``single_file``, a sorted frame is merged into one part without a shuffle.
    Use ``single_file`` only for bounded reports such as a top-k.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists")
    if format == "csv":
        _options(writer).csv(path)
    elif format == "parquet":
        writer.parquet(path)
    elif format == "json":
        writer.option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    else:
        raise ValueError("format must be 'csv', 'parquet' or 'json'")


def read_report(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    order: Sequence[Column] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """A stored report with its declared types. Texts are what they were: leading zeros, line breaks and blanks stay in ids, and
    empty text differs from NULL.

    ``order`` restores the report's row order (file order is not relied
    upon) and ``limit`` keeps the first rows. A missing report is an error.
    """
    check_limit(limit)
    reader = _options(spark.read.schema(schema)).options(mode="FAILFAST", multiLine=True, emptyValue=EMPTY)
    df = reader.csv(path)
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts})
    if order:
        df = df.orderBy(*order)
    return df.limit(limit) if limit is not None else df


def mark_published(spark: SparkSession, run_root: str, counts: list[tuple[str, int]]) -> None:
    """Writes the run's marker, after every report of the run has committed."""
    spark.createDataFrame(counts, MARKER_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{run_root}/{MARKER}"
    )


def published_reports(spark: SparkSession, run_root: str) -> DataFrame:
    """The reports of a completed run; an error if the run is not published."""
    return spark.read.schema(MARKER_SCHEMA).json(f"{run_root}/{MARKER}")
