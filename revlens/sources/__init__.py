"""Readers and writers: input tables, stored reports, versioned stores."""

from revlens.sources.reports import read_report, write_report
from revlens.sources.store import VersionedStore
from revlens.sources.tables import read_reviews, read_table

__all__ = ["VersionedStore", "read_report", "read_reviews", "read_table", "write_report"]
