"""Column expressions used across the jobs."""

from tributary.functions.accesslog import parse_log_line, parse_log_lines, request_url, utc_day, utc_minute
from tributary.functions.dates import calendar_date, strict_iso_date
from tributary.functions.format import delimited_line, item_list, render, stringify
from tributary.functions.text import contains_all, split_words, tokenize

__all__ = [
    "calendar_date",
    "contains_all",
    "delimited_line",
    "item_list",
    "parse_log_line",
    "parse_log_lines",
    "render",
    "request_url",
    "split_words",
    "strict_iso_date",
    "stringify",
    "tokenize",
    "utc_day",
    "utc_minute",
]
