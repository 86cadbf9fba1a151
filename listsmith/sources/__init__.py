"""Readers for the warehouse tables, with declared schemas."""

from listsmith.sources.tables import SCHEMAS, Tables, read_table, register_views

__all__ = ["SCHEMAS", "Tables", "read_table", "register_views"]
