"""Sources: fixed-schema readers for landed tables and topic streams."""

from sensorpane.sources.records import (
    RECORD_COLUMNS,
    RECORD_ID,
    RECORD_SCHEMA,
    SchemaMismatch,
    read_commits,
    read_increment,
    read_raw,
    read_records,
    read_routes,
    unique_records,
)

__all__ = [
    "RECORD_COLUMNS",
    "RECORD_ID",
    "RECORD_SCHEMA",
    "SchemaMismatch",
    "read_commits",
    "read_increment",
    "read_raw",
    "read_records",
    "read_routes",
    "unique_records",
]
