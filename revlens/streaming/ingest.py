"""Incremental ingestion of landing files.

The landing folder is read as a file stream: each file is taken once, and
the query's checkpoint records which files are done, so a stopped run
resumes at the first file it had not finished. Classified lines go to a
Parquet file sink partitioned by outcome; the sink's own commit log makes
every micro-batch visible exactly once, so a batch replayed after a crash
never shows up twice. The curated reviews, the quarantine and the per-file
audit are then read from the sink exactly as for a batch ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.operators import ingest
from revlens.plans.ingest import CLASSIFIED_DDL, IngestTables
from revlens.streaming.sources import run_to_end


def run_incremental_ingest(lines: DataFrame, root: str, available_now: bool = True):
    """Streams landed lines (a streaming frame with the ``review_lines``
    columns) into the ingestion tables under ``root``."""
    tables = IngestTables(root)
    columns = [c.split(" ")[0] for c in CLASSIFIED_DDL.split(", ")]
    classified = ingest.classified_lines(lines).select(*columns)
    writer = (
        classified.writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", tables.lines)
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        run_to_end(q)
    return tables, q
