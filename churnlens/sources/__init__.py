"""Reading the raw feeds and service logs, and loading them into typed tables."""

from churnlens.sources.raw import load_raw_tables, read_feed, read_service_log
from churnlens.sources.typed import typed_table

__all__ = ["load_raw_tables", "read_feed", "read_service_log", "typed_table"]
