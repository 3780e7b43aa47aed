"""Readers, writers and landing of the source tables."""

from reelkit.sources.tables import SCHEMAS, Tables, load, read_table, table_path, write_table

__all__ = ["SCHEMAS", "Tables", "load", "read_table", "table_path", "write_table"]
