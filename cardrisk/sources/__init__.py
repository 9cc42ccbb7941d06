"""Readers for the input tables."""

from cardrisk.sources.raw import (
    RAW_SOURCE_COLUMNS,
    SCORING_REQUIRED_COLUMNS,
    check_required_columns,
    raw_lines,
    read_raw_file,
)
from cardrisk.sources.tables import read_table, table_path

__all__ = [
    "RAW_SOURCE_COLUMNS",
    "SCORING_REQUIRED_COLUMNS",
    "check_required_columns",
    "raw_lines",
    "read_raw_file",
    "read_table",
    "table_path",
]
