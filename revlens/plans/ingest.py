"""Batch ingestion of landed review lines.

One pass classifies every line and stores the outcome in a single table
partitioned by ``kind``: ``kind=valid`` holds the curated review rows,
``kind=invalid`` the quarantine (line as landed plus reason) and
``kind=blank`` only positions. The per-file audit is computed from that
stored table, so the JSON is parsed once however many outputs are read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import ingest

CLASSIFIED_DDL = (
    "file_name string, line_no bigint, reason string, value string, digest binary, asin string, "
    "reviewerID string, overall double, unixReviewTime bigint, verified boolean, vote string, "
    "reviewText string, summary string, helpful array<bigint>, kind string"
)

MENDED_DDL = ", ".join(c for c in CLASSIFIED_DDL.split(", ") if c.split(" ")[0] in ingest.REVIEW_ROW)
#: What tells lines apart.
LINE = ["file_name", "line_no"]


@dataclass(frozen=True)
class IngestTables:
    """Where one ingestion target keeps its outputs."""

    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def mended(self) -> str:
        """Rows of quarantined lines that a replay could read."""
        return f"{self.root}/mended"

    def classified(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CLASSIFIED_DDL).parquet(self.lines)

    def reviews(self, spark: SparkSession, with_run: bool = False) -> DataFrame:
        """The curated review rows, mended ones included. ``with_run`` adds whether a row is from the ``original`` run or a ``replay``."""
        rows = ingest.ingested_reviews(self.classified(spark)).withColumn("run", F.lit("original"))
        if (mended := read_if_there(spark, self.mended, MENDED_DDL)) is not None:
            rows = rows.unionByName(mended.withColumn("run", F.lit("replay")))
        return rows if with_run else rows.drop("run")

    def quarantine(self, spark: SparkSession, with_reason: bool = False) -> DataFrame:
        """The rejected lines that no replay has mended yet."""
        rows = ingest.quarantined_lines(self.classified(spark), with_reason)
        mended = read_if_there(spark, self.mended, MENDED_DDL)
        return rows if mended is None else rows.join(mended, LINE, "left_anti")

    def audit(self, spark: SparkSession) -> DataFrame:
        """Per-file line counts over everything ingested here."""
        return ingest.file_audit(self.classified(spark))


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def ingest_review_lines(spark: SparkSession, lines: DataFrame, root: str) -> IngestTables:
    """Classifies ``lines`` and appends them to the tables under ``root``,
    then stores a snapshot of the per-file audit under ``root/audit``.

    Lines that are there already, by file and number, are passed over. So a delivery can be ingested again, also after a stop at any point."""
    tables = IngestTables(root)
    columns = [c.split(" ")[0] for c in CLASSIFIED_DDL.split(", ")]
    before = read_if_there(spark, tables.lines, CLASSIFIED_DDL)
    new = lines if before is None else lines.join(before.select(*LINE), LINE, "left_anti")
    stored = ingest.classified_lines(new).select(*columns)
    stored.write.mode("append").partitionBy("kind").parquet(tables.lines)
    tables.audit(spark).write.mode("errorifexists").parquet(f"{root}/audit/{uuid.uuid4().hex}")
    return tables


def replay_quarantine(spark: SparkSession, tables: IngestTables, resends: DataFrame) -> None:
    """Reads the quarantined lines again, with the texts sent again for them, and adds what can be read now to the curated reviews.

    What was mended before stays as it is. So a replay can be repeated, also after a stop at any point, and batches of texts sent again can be replayed
    one after the other in the order of their times. Only one replay may run at a time."""
    ingest.mended_lines(tables.quarantine(spark), resends).write.mode("append").parquet(tables.mended)
