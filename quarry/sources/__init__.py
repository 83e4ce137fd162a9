"""Readers and writers: named Parquet tables, SQL tables and text line datasets."""

from quarry.sources.tables import read_table, scan_table

__all__ = ["read_table", "scan_table"]
