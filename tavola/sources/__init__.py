"""Reading the raw tables with their declared schemas, and storing results."""

from tavola.sources.tables import RAW_SCHEMAS, read_table, read_tables
from tavola.sources.store import (
    latest_version,
    publish_version,
    shared_root,
    write_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "read_table",
    "read_tables",
    "shared_root",
    "write_table",
    "publish_version",
    "latest_version",
]
