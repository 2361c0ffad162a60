"""Typed table scans and durable table writes."""

from gridcast.sources.storage import checkpointed, read_back, run_dir, shared_dir, write_table
from gridcast.sources.tables import empty_table, load, load_optional, load_paths

__all__ = ["checkpointed", "empty_table", "load", "load_optional", "load_paths", "read_back", "run_dir", "shared_dir", "write_table"]
