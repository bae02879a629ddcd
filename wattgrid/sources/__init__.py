"""Readers of the landed report tables and report files, and staged-table sinks."""

from wattgrid.sources.tables import MarketReports, read_table

__all__ = ["MarketReports", "read_table"]
