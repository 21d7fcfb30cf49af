"""Readers and writers: Parquet tables, CSV dumps and exports, raw dump lines."""
from postlens.sources.tables import (
    read_dump_lines,
    read_load_days,
    read_table,
    read_tweets,
    table_path,
)

__all__ = [
    "read_dump_lines",
    "read_load_days",
    "read_table",
    "read_tweets",
    "table_path",
]
