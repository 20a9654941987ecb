"""Sources and sinks: stored tables, landed payloads and published reports."""

from puckline.sources.tables import read_table, read_tables, work_dir

__all__ = ["read_table", "read_tables", "work_dir"]
