"""Streaming file sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_files(
    spark: SparkSession,
    schema: T.StructType,
    source_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``source_dir`` (those matching ``file_glob``)
    as a stream. Each file is taken once, oldest first; the query's
    checkpoint remembers which files were taken."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def stream_table(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """A Parquet table as a stream, whether it is one file or a folder of part files."""
    # A pattern may match either; a plain path would have to be a folder.
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def run_to_end(query) -> None:
    """Waits for an available-now query and re-raises its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
