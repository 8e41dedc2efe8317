"""Readers: Parquet tables, text lines, delimited text and literal data."""

from tributary.sources.tables import read_table
from tributary.sources.text import (
    from_elements,
    generate_sequence,
    read_csv,
    read_csv_masked,
    read_delimited,
    read_text,
)

__all__ = [
    "from_elements",
    "generate_sequence",
    "read_csv",
    "read_csv_masked",
    "read_delimited",
    "read_table",
    "read_text",
]
