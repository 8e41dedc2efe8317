"""Text sources: lines, delimited records, masked column reads and literals.

Delimited text is read as lines and split on the JVM side, so every rule
(field count, empty field as null, failing conversion) is an ordinary column
expression inside whole-stage code generation and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text(spark: SparkSession, path: str, line_delimiter: str | None = None) -> DataFrame:
    """One row per line of the files under ``path``, in a column ``value``."""
    if line_delimiter is None or line_delimiter == "\n":
        return spark.read.text(path)
    return spark.read.text(path, lineSep=line_delimiter)


def _quoted(delimiter: str) -> str:
    """A Java regular expression that matches ``delimiter`` literally."""
    return "\\Q" + delimiter + "\\E"


def _convert(field: Column, data_type: T.DataType, position: int) -> Column:
    """Empty text reads as null; text that does not convert fails the job."""
    if isinstance(data_type, T.StringType):
        return F.when(field == "", F.lit(None).cast("string")).otherwise(field)
    converted = F.try_cast(field, data_type) if hasattr(F, "try_cast") else field.try_cast(data_type)
    failure = F.raise_error(F.concat(F.lit(f"field {position + 1} does not convert: "), field))
    return (
        F.when((field == "") | field.isNull(), F.lit(None).cast(data_type))
        .when(converted.isNull(), failure.cast(data_type))
        .otherwise(converted)
    )


def _split_checked(
    line: Column, delimiter: str, fields: int, trailing_delimiter: bool, exact: bool
) -> Column:
    """Split a line into its fields and fail on a line of the wrong shape."""
    parts = F.split(line, _quoted(delimiter), -1)
    expected = fields + (1 if trailing_delimiter else 0)
    size = F.size(parts)
    bad_shape = (size != expected) if exact else (size < expected)
    if trailing_delimiter and exact:
        bad_shape = bad_shape | (F.element_at(parts, -1) != "")
    return F.when(
        bad_shape,
        F.raise_error(F.concat(F.lit(f"malformed line, expected {fields} fields: "), line)).cast("array<string>"),
    ).otherwise(parts)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    field_delimiter: str = "|",
    line_delimiter: str | None = None,
    trailing_delimiter: bool = False,
) -> DataFrame:
    """Read delimited text with a declared schema, failing on malformed lines.

    Fields are never quoted or escaped. An empty field reads as null. A line
    with the wrong number of fields, or a field that does not convert to its
    column type, fails the job. With ``trailing_delimiter`` every field,
    the last one included, is followed by the delimiter (the TPC-H ``.tbl``
    layout).
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    lines = read_text(spark, path, line_delimiter)
    parts = _split_checked(F.col("value"), field_delimiter, len(schema.fields), trailing_delimiter, exact=True)
    split = lines.select(parts.alias("_fields"))
    return split.select(
        *[
            _convert(F.col("_fields")[i], f.dataType, i).alias(f.name)
            for i, f in enumerate(schema.fields)
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    line_delimiter: str = "\n",
    field_delimiter: str = ",",
) -> DataFrame:
    """Typed rows from delimited text with no header, quoting or escaping."""
    return read_delimited(spark, path, schema, field_delimiter, line_delimiter)


def read_csv_masked(
    spark: SparkSession,
    path: str,
    mask: str,
    schema: T.StructType | str,
    field_delimiter: str = "|",
    line_delimiter: str | None = None,
    trailing_delimiter: bool = True,
) -> DataFrame:
    """Read only the fields whose mask character is ``1``.

    ``schema`` names and types the selected fields, in file order. A line
    with fewer fields than the mask is long fails the job; an empty selected
    field reads as null. Unselected fields are never converted. By default
    every field, the last one included, is followed by the delimiter.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    positions = [i for i, flag in enumerate(mask) if flag == "1"]
    if set(mask) - {"0", "1"}:
        raise ValueError(f"a field mask holds only 0 and 1: {mask!r}")
    if len(positions) != len(schema.fields):
        raise ValueError(f"mask {mask!r} selects {len(positions)} fields, schema has {len(schema.fields)}")
    lines = read_text(spark, path, line_delimiter)
    parts = _split_checked(F.col("value"), field_delimiter, len(mask), trailing_delimiter, exact=False)
    split = lines.select(parts.alias("_fields"))
    return split.select(
        *[
            _convert(F.col("_fields")[pos], f.dataType, pos).alias(f.name)
            for pos, f in zip(positions, schema.fields)
        ]
    )


def from_elements(spark: SparkSession, elements: Iterable, schema: T.StructType | str | None = None) -> DataFrame:
    """A DataFrame from literal data; scalars become a single ``value`` column.

    Meant for small literal inputs such as lookup tables; the data passes
    through the driver.
    """
    rows = list(elements)
    if not rows:
        raise ValueError("from_elements needs at least one element")
    if schema is None and not isinstance(rows[0], (tuple, list, dict)):
        return spark.createDataFrame([(r,) for r in rows], ["value"])
    return spark.createDataFrame(rows, schema)


def generate_sequence(spark: SparkSession, first: int, last: int, num_partitions: int | None = None) -> DataFrame:
    """Integers from ``first`` to ``last``, both included, in a ``value`` column."""
    return spark.range(first, last + 1, 1, num_partitions).withColumnRenamed("id", "value")


def column_names(df: DataFrame, keys: Sequence) -> list[str]:
    """Resolve keys given by name or by position to column names."""
    return [df.columns[k] if isinstance(k, int) else k for k in keys]
