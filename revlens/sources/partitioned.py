"""A table published in versions, partition by partition.

Large curated tables cannot be rewritten whole for every batch of new rows.
Here a table is split into partitions by a value derived from each row
(for reviews: the UTC month of the review), and each version lists the
folder holding every partition. Publishing a change writes new folders
only for the partitions it touches and lists the previous folders for all
others; readers read exactly the folders of one version, so they never see
a half-written state, and no folder is ever overwritten or deleted.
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
        T.StructField("published_at", T.TimestampType()),
        T.StructField("partitions", T.MapType(T.StringType(), T.StringType())),
    ]
)

PARTITION_COLUMN = "_partition"


class PartitionedStore:
    """Parquet table under ``root`` with one folder per partition and version."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_versions"

    def latest(self, spark: SparkSession, version: int | None = None) -> tuple[int, dict[str, str]] | None:
        """(version, {partition: folder}) of the newest version, or None. With ``version``, of the newest
        entry for that one."""
        try:
            log = spark.read.schema(LOG_SCHEMA).json(self.log)
            rows = (
                (log if version is None else log.where(F.col("version") == version))
                .orderBy(F.desc("version"), F.desc("published_at"))
                .limit(1)
                .collect()
            )
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return (rows[0]["version"], dict(rows[0]["partitions"])) if rows else None

    def read(
        self, spark: SparkSession, schema: T.StructType, partitions: list[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """The newest version, or ``version`` (or some of its partitions); empty if none yet.

        Folders are read per write run: one partitioned read of each run's
        folder, pruned to the partitions this version takes from it, so the
        files are listed once per run rather than once per partition.
        """
        latest = self.latest(spark, version)
        folders = dict(latest[1]) if latest else {}
        if partitions is not None:
            wanted = set(partitions)
            folders = {p: f for p, f in folders.items() if p in wanted}
        if not folders:
            return spark.createDataFrame([], schema)
        by_run: dict[str, list[str]] = {}
        for p, folder in folders.items():
            by_run.setdefault(folder.rsplit("/", 1)[0], []).append(p)
        with_partition = T.StructType([*schema.fields, T.StructField(PARTITION_COLUMN, T.StringType())])
        parts = [
            spark.read.schema(with_partition)
            .parquet(run)
            .where(F.col(PARTITION_COLUMN).isin(sorted(values)))
            .drop(PARTITION_COLUMN)
            for run, values in sorted(by_run.items())
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def publish_partitions(
        self,
        df: DataFrame,
        partition: F.Column,
        version: int,
        base: dict[str, str],
        cluster_by: list[str] | None = None,
        touched: list[str] | None = None,
    ) -> dict:
        """Writes ``df`` split by ``partition`` into new folders and publishes
        ``version`` as ``base`` with the written partitions replaced.

        Rows are rebalanced by partition value, so each task writes one or a
        few partition folders; adaptive execution merges small groups and
        splits a busy partition over several tasks. ``cluster_by`` is accepted
        for callers that want rows sorted within each written file. ``touched``
        may list the partition values ``df`` holds, when the caller knows them.
        """
        spark = df.sparkSession
        run = f"{self.root}/v{version:012d}-{uuid.uuid4().hex}"
        keyed = df.withColumn(PARTITION_COLUMN, partition)
        if touched is None:
            touched = [r[0] for r in keyed.select(PARTITION_COLUMN).distinct().collect()]
        if touched:
            balanced = keyed.hint("rebalance", PARTITION_COLUMN)
            if cluster_by:
                balanced = balanced.sortWithinPartitions(PARTITION_COLUMN, *cluster_by)
            balanced.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(run)
        folders = dict(base)
        for p in touched:
            folders[p] = f"{run}/{PARTITION_COLUMN}={p}"
        entry = spark.createDataFrame(
            [(int(version), dt.datetime.now(dt.timezone.utc), folders)], LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").json(self.log)
        return folders
