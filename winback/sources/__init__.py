"""Typed readers, stored tables and exports."""

from winback.sources.readers import Tables, load_tables, load_typed_table

__all__ = ["Tables", "load_tables", "load_typed_table"]
