"""Readers of the input tables and raw exports, and writers of outputs."""

from debtcast.sources.tables import SCHEMAS, MissingColumnsError, read_table, table_path

__all__ = ["SCHEMAS", "MissingColumnsError", "read_table", "table_path"]
