"""Readers and writers: Parquet source tables, JDBC, workbook files, table sinks."""

from wardbook.sources.tables import SOURCE_TABLES, Tables, read_table, schema_of

__all__ = ["SOURCE_TABLES", "Tables", "read_table", "schema_of"]
