"""Readers and writers: Parquet tables, versioned result folders and JDBC."""

from circulation.sources.tables import (
    read_table,
    read_tables_dir,
    scan_books,
    scan_loans,
    scan_loans_v1,
    stored_loans,
    upgrade_loans,
)
from circulation.sources.sinks import write_table, read_written

__all__ = [
    "read_table",
    "read_tables_dir",
    "scan_books",
    "scan_loans",
    "scan_loans_v1",
    "stored_loans",
    "upgrade_loans",
    "write_table",
    "read_written",
]
