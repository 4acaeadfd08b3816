"""Loading deliveries of JSON review files.

A delivery is a folder of JSON lines. Its lines are classified as in any ingestion and added, in one load, to the table of delivered
lines; rejected ones stay there in quarantine. The curated reviews are those there were before and all delivered ones. Then every product's score is published beside the one it had before
the latest load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import ingest, ratings
from revlens.plans.ingest import CLASSIFIED_DDL
from revlens.schema import REVIEW_FIELDS
from revlens.session import stored
from revlens.sources.loads import LoadedTable
from revlens.sources.reports import read_report, write_report
from revlens.sources.tables import read_json_lines

SCORES_DDL = "asin string, review_count bigint, avg_score double, new_reviews bigint, previous_score double"


class DeliveredReviews:
    """Curated reviews: the rows of ``existing`` and those of all deliveries loaded under ``root``."""

    def __init__(self, existing: DataFrame, root: str):
        self.spark, self.existing, self.root = existing.sparkSession, existing, root.rstrip("/")
        self.lines = LoadedTable(f"{self.root}/lines", CLASSIFIED_DDL)

    def reviews(self) -> DataFrame:
        """The review fields, and whether the latest load brought the row (``new``)."""
        latest = self.lines.loads(self.spark)[-1:]
        delivered = self.lines.read(self.spark).where(F.col("kind") == ingest.VALID)
        delivered = delivered.select(*REVIEW_FIELDS.names, F.col("load").isin(latest).alias("new"))
        return self.existing.select(*REVIEW_FIELDS.names, F.lit(False).alias("new")).union(delivered)

    def quarantine(self) -> DataFrame:
        """(file_name, value, reason) of the rejected lines."""
        rejected = self.lines.read(self.spark).where(F.col("kind") == ingest.INVALID)
        return rejected.select("file_name", "value", "reason")

    def load(self, files: str) -> None:
        """Adds the JSON files of a folder. Files that an earlier load has, by name, are passed over, so the same delivery
        counts once however often it is loaded and wherever a load was stopped."""
        known = self.lines.read(self.spark).select("file_name").distinct()
        new = read_json_lines(self.spark, files).join(known, "file_name", "left_anti").withColumn("line_no", F.lit(None).cast("bigint"))
        columns = [c.split(" ")[0] for c in CLASSIFIED_DDL.split(", ")]
        lines = stored(ingest.classified_lines(new).select(*columns), "delivery")
        if not lines.isEmpty():
            self.lines.add(lines)

    def publish_scores(self) -> DataFrame:
        """Writes the scores of all products as a headed CSV report in a new folder, and reads them back."""
        path = f"{self.root}/scores/{uuid.uuid4().hex}"
        write_report(ratings.refreshed_scores(self.reviews()), path)
        return read_report(self.spark, path, SCORES_DDL)
