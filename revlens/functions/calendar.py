"""Calendar keys from epoch seconds, always in UTC.

Spark's ``year``/``month`` on a timestamp follow the session time zone.
Going through the UTC calendar date instead makes every calendar key
independent of the caller's session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value; NULL stays NULL."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(s / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_timestamp(seconds: Column | str) -> Column:
    """The instant given by epoch seconds, as a timestamp."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(s)
