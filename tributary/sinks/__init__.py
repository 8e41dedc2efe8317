"""Writers: text lines, delimited text, formatted reports and printing."""

from tributary.sinks.text import (
    WriteMode,
    multi_sink,
    print_rows,
    write_csv,
    write_formatted_text,
    write_text,
)

__all__ = ["WriteMode", "multi_sink", "print_rows", "write_csv", "write_formatted_text", "write_text"]
