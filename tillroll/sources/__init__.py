"""Readers for the eight retail tables, with declared schemas."""

from tillroll.sources.tables import (
    RETAIL_TABLES,
    SCHEMAS,
    UnknownTableError,
    load_tables,
    read_table,
    table_overview,
)

__all__ = [
    "RETAIL_TABLES",
    "SCHEMAS",
    "UnknownTableError",
    "load_tables",
    "read_table",
    "table_overview",
]
