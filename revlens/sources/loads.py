"""A table that grows by whole loads.

Each load is written to a folder of its own, and only then named in the table's log. Readers take the folders that the log names, so a load that was stopped leaves nothing that they would
see, and can simply be done again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources.tables import path_is_missing

LOG_SCHEMA = T.StructType([T.StructField("load", T.StringType()), T.StructField("loaded_at", T.TimestampType())])


class LoadedTable:
    """Parquet table under ``root`` whose rows are read with the ``load`` that brought them. Only one load may run at a time."""

    def __init__(self, root: str, schema: str):
        self.root, self.schema = root.rstrip("/"), schema
        self.log = f"{self.root}/_loads"

    def loads(self, spark: SparkSession) -> list[str]:
        """All finished loads, the first one first."""
        try:
            rows = spark.read.schema(LOG_SCHEMA).json(self.log).orderBy("loaded_at", "load").collect()
        except Exception as err:
            if path_is_missing(err):
                return []
            raise
        return [r["load"] for r in rows]

    def add(self, df: DataFrame) -> str:
        """Adds ``df`` as one load and returns its name."""
        load = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/load={load}")
        entry = df.sparkSession.createDataFrame([(load, dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.log)
        return load

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of all finished loads, with their ``load``."""
        paths = [f"{self.root}/load={load}" for load in self.loads(spark)]
        if not paths:
            return spark.createDataFrame([], f"{self.schema}, load string")
        return spark.read.schema(f"{self.schema}, load string").option("basePath", self.root).parquet(*paths)
