"""Readers for trace exports and table folders, and the audit store."""

from auditlens.sources.tables import read_table
from auditlens.sources.trace import batch_id_from_file, read_trace

__all__ = ["read_table", "read_trace", "batch_id_from_file"]
