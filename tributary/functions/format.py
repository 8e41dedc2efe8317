"""Rendering values as text lines, the way the text sinks print them.

Python-style rendering: ``None``, ``True`` and ``False`` as words, tuples as
``(a, b)`` with nested tuples in parentheses, arrays as ``[1, 2]``. Every
rendering is built from the DataFrame's schema as a JVM column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def render(col: Column, data_type: T.DataType) -> Column:
    """Text of one value of the given type, never null."""
    if isinstance(data_type, T.StructType):
        inner = [render(col[f.name], f.dataType) for f in data_type.fields]
        joined = F.concat_ws(", ", *inner) if inner else F.lit("")
        return F.when(col.isNull(), F.lit("None")).otherwise(F.concat(F.lit("("), joined, F.lit(")")))
    if isinstance(data_type, T.ArrayType):
        elements = F.transform(col, lambda e: render(e, data_type.elementType))
        return F.when(col.isNull(), F.lit("None")).otherwise(
            F.concat(F.lit("["), F.array_join(elements, ", "), F.lit("]"))
        )
    if isinstance(data_type, T.BooleanType):
        return F.when(col.isNull(), F.lit("None")).when(col, F.lit("True")).otherwise(F.lit("False"))
    return F.coalesce(col.cast("string"), F.lit("None"))


def stringify(df, columns: list[str] | None = None, tuple_form: bool = True) -> Column:
    """One text line per row: a single column as itself, several as a tuple."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    if len(fields) == 1 and not tuple_form:
        return render(F.col(fields[0].name), fields[0].dataType)
    parts = [render(F.col(f.name), f.dataType) for f in fields]
    if len(parts) == 1:
        return parts[0]
    return F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")"))


def delimited_line(df, delimiter: str, trailing_delimiter: bool = False, null_text: str = "") -> Column:
    """Fields joined by ``delimiter``, never quoted; nulls as ``null_text``.

    Fails the job when a string field holds the delimiter or a line break,
    since such a line could not be read back.
    """
    parts = []
    for f in df.schema.fields:
        value = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            bad = value.contains(delimiter) | value.rlike("[\\n\\r]")
            value = F.when(
                bad, F.raise_error(F.concat(F.lit(f"field {f.name} holds the delimiter or a line break: "), value))
            ).otherwise(value)
        else:
            value = value.cast("string")
        parts.append(F.coalesce(value, F.lit(null_text)))
    line = F.concat_ws(delimiter, *parts)
    return F.concat(line, F.lit(delimiter)) if trailing_delimiter else line


def item_list(col: Column) -> Column:
    """An integer array as ``[1, 2, 3]``."""
    return F.concat(F.lit("["), F.array_join(col, ", "), F.lit("]"))
