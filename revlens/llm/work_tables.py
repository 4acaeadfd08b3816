"""Tables that a job writes for itself in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.session import fresh_dir


def stored(df: DataFrame, name: str = "work") -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    What was computed survives the loss of executors and is computed once, and Spark knows its size."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or one made from it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
