"""Number rows without bringing them together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import stored

#: Rows of a partition in the numbers that ``monotonically_increasing_id`` gives.
_ROW_BITS = 33


def numbered(df: DataFrame, order: list[str], within: list[str] | None = None, name: str = "number") -> DataFrame:
    """``df`` with the place of each row, from 0 without gaps, by the columns ``order`` within its group ``within``.

    Rows are sorted over all tasks by ranges of these columns, each task counts its own, and the counts of the tasks before are
    added. The sorted rows are stored, so a lost executor changes no number. The columns of ``order`` should tell rows apart, as
    equal ones are sorted by one task; those of ``within`` must not be NULL."""
    within = within or []
    keys = [F.asc_nulls_first(c) for c in [*within, *order]]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_part", F.shiftright("_at", _ROW_BITS))
    parts = rows.groupBy(*within, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(*within).orderBy("_part") if within else Window.orderBy("_part")
    parts = parts.withColumn("_before", F.sum("_rows").over(before) - F.col("_rows")).drop("_rows")
    number = F.col("_at") - F.col("_first") + F.col("_before")
    return rows.join(parts, [*within, "_part"]).select(*df.columns, number.alias(name))
