"""Text sinks.

Each sink writes a folder of part files, one per partition of the data being
written; ``set_parallelism`` (``coalesce``) decides how many. The write mode
follows the two options of the batch dataflow API: refuse an existing target
(the default) or replace it.
"""

from __future__ import annotations

import enum
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from tributary.functions.format import delimited_line, stringify


class WriteMode(enum.Enum):
    NO_OVERWRITE = "errorifexists"
    OVERWRITE = "overwrite"


def _mode(mode: WriteMode | str) -> str:
    return mode.value if isinstance(mode, WriteMode) else WriteMode[mode.upper()].value


def write_text(df: DataFrame, path: str, mode: WriteMode | str = WriteMode.NO_OVERWRITE) -> None:
    """One line per row: single values as themselves, rows as ``(a, b)``."""
    line = stringify(df, tuple_form=len(df.columns) > 1)
    df.select(line.alias("value")).write.mode(_mode(mode)).text(path)


def write_csv(
    df: DataFrame,
    path: str,
    line_delimiter: str = "\n",
    field_delimiter: str = ",",
    mode: WriteMode | str = WriteMode.NO_OVERWRITE,
    trailing_delimiter: bool = False,
) -> None:
    """Fields joined by the delimiter, never quoted; nulls as empty fields."""
    line = delimited_line(df, field_delimiter, trailing_delimiter)
    writer = df.select(line.alias("value")).write.mode(_mode(mode))
    if line_delimiter != "\n":
        writer = writer.option("lineSep", line_delimiter)
    writer.text(path)


def write_formatted_text(
    df: DataFrame,
    path: str,
    formatter: Callable[[DataFrame], Column] | Column,
    mode: WriteMode | str = WriteMode.OVERWRITE,
) -> None:
    """One user-formatted line per row; ``formatter`` is a column or builds one."""
    line = formatter(df) if callable(formatter) else formatter
    df.select(line.alias("value")).write.mode(_mode(mode)).text(path)


def print_rows(df: DataFrame, limit: int = 20, to_error: bool = False) -> list[str]:
    """Render rows on the executors and print at most ``limit`` of them.

    Only the bounded head of the data is brought to the driver.
    """
    line = stringify(df, tuple_form=len(df.columns) > 1)
    out = sys.stderr if to_error else sys.stdout
    lines = [r[0] for r in df.select(line.alias("value")).limit(limit).toLocalIterator()]
    for text in lines:
        print(text, file=out)
    return lines


def multi_sink(df: DataFrame, sinks: Sequence[Callable[[DataFrame], None]]) -> None:
    """Feed several sinks from one result computed once.

    The result is persisted for the duration of the writes so that each sink
    reads the stored rows instead of recomputing the plan.
    """
    stored = df.persist()
    try:
        for sink in sinks:
            sink(stored)
    finally:
        stored.unpersist()
