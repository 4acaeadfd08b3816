"""A table published in whole versions, never overwritten in place.

Each version is written to its own new folder; only after the write has
committed is a row naming it appended to the store's version log. Readers
go through the log, so they see either the previous version or the new
one, never a half-written folder. Replaying a version (after a crash)
writes another folder and another log row with identical contents.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


class VersionedStore:
    """Parquet table under ``root`` with an append-only version log."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_versions"

    def publish(self, df: DataFrame, version: int) -> str:
        """Writes ``df`` as ``version`` and returns the folder it went to."""
        path = f"{self.root}/v{version:012d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        spark = df.sparkSession
        entry = spark.createDataFrame(
            [(int(version), path, dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").json(self.log)
        return path

    def versions(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LOG_SCHEMA).json(self.log)

    def latest(self, spark: SparkSession) -> tuple[int, str] | None:
        """(version, path) of the newest published version, or None."""
        try:
            rows = (
                self.versions(spark)
                .orderBy(F.desc("version"), F.desc("published_at"))
                .limit(1)
                .collect()
            )
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return (rows[0]["version"], rows[0]["path"]) if rows else None

    def path_of(self, spark: SparkSession, version: int) -> str | None:
        """Folder of a published ``version``, or None if it was never published."""
        try:
            rows = (
                self.versions(spark)
                .where(F.col("version") == version)
                .orderBy(F.desc("published_at"))
                .limit(1)
                .collect()
            )
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return rows[0]["path"] if rows else None

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """The newest version; an error if nothing was published yet."""
        latest = self.latest(spark)
        if latest is None:
            raise FileNotFoundError(f"no version published under {self.root}")
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(latest[1])
