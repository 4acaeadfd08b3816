"""Where jobs put what they write, and how they cut long lineages.

Jobs never pick a machine-local folder: everything they write goes under
the shared folder the cluster names in ``spark.checkpoint.dir``, in a fresh
sub-folder per run so that nothing a reader may be using is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/revlens/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back: computed
    once, with no lineage behind it, and of a size that Spark knows."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materializes ``df`` in the shared checkpoint folder
    and returns a frame with no lineage behind it."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/revlens/rdd-checkpoints")
    return df.checkpoint(eager=True)


def scale_settings(input_bytes: int, total_cores: int, bytes_per_partition: int = 256 << 20) -> dict[str, str]:
    """Session settings suggested for running the jobs over ``input_bytes`` of
    Parquet on a cluster with ``total_cores`` cores. Pass them to the session
    builder; the library itself never changes session settings.

    Shuffle partitions are sized so that each holds about
    ``bytes_per_partition`` before adaptive execution coalesces small ones,
    and never fewer than twice the cores. Skewed partitions are split by
    adaptive execution, and streaming state lives in RocksDB rather than on
    the JVM heap.
    """
    partitions = max(2 * total_cores, -(-input_bytes // bytes_per_partition))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(bytes_per_partition // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(bytes_per_partition, 256 << 20)),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
