"""Storage round trips: delimited text extracts and partitioned tables.

The ``.tbl`` layout writes every field followed by ``|`` (so each line ends
with the delimiter), nulls as empty fields, numbers in decimal (doubles in a
form that reads back to the same value) and strings unquoted. Reading it back
with a declared schema is strict: a wrong field count or a field that does
not convert fails the job. See ``tributary.sources.text`` and
``tributary.sinks.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.dates import strict_iso_date
from tributary.session import work_path
from tributary.sinks.text import WriteMode, write_csv
from tributary.sources.tables import read_table
from tributary.sources.text import read_delimited

LINE_RECORDS_SCHEMA = (
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity bigint, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
    "l_shipdate string, l_commitdate string, l_receiptdate string, l_shipinstruct string, "
    "l_shipmode string, l_comment string"
)


def write_tbl(df: DataFrame, path: str, mode: WriteMode = WriteMode.OVERWRITE) -> None:
    """Write a frame as ``.tbl`` text: every field followed by ``|``."""
    write_csv(df, path, field_delimiter="|", mode=mode, trailing_delimiter=True)


def read_tbl(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read ``.tbl`` text with a declared schema, failing on malformed lines."""
    return read_delimited(spark, path, schema, field_delimiter="|", trailing_delimiter=True)


def tbl_roundtrip_at(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Write line items to ``folder`` as ``.tbl`` text and read them back typed."""
    write_tbl(lines.select(*T._parse_datatype_string(LINE_RECORDS_SCHEMA).names), folder)
    return read_tbl(spark, folder, LINE_RECORDS_SCHEMA)


def tbl_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Line items written as pipe-delimited text and read back with the declared schema.

    The text goes to a new folder under the session's checkpoint root.
    """
    return tbl_roundtrip_at(spark, read_table(spark, base, "line_records"), work_path(spark, "tbl-roundtrip"))


TBL_ROUNDTRIP_SQL = "SELECT * FROM line_records"


def write_by_ship_year(lines: DataFrame, folder: str) -> None:
    """Store line items in ``folder`` partitioned by ``ship_year``, replacing its content.

    Rows without a ship date go to the null partition. No shuffle: every task
    sorts its own rows by year and writes at most one file per year, so a
    large year is spread over all tasks instead of landing in one.
    """
    year = F.year(strict_iso_date(F.col("l_shipdate")))
    (
        lines.withColumn("ship_year", year)
        .sortWithinPartitions("ship_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("ship_year")
        .parquet(folder)
    )


def rows_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """``(ship_year, rows)`` as read back from a folder partitioned by ship year."""
    stored = spark.read.parquet(folder)
    return stored.groupBy(F.col("ship_year").cast("int").alias("ship_year")).agg(F.count(F.lit(1)).alias("rows"))


def write_partitioned_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line items stored by ship year in a new folder; rows per stored partition."""
    folder = work_path(spark, "lines-by-ship-year")
    write_by_ship_year(read_table(spark, base, "line_records"), folder)
    return rows_per_partition(spark, folder)


WRITE_PARTITIONED_LINES_SQL = """
SELECT CAST(year(CAST(l_shipdate AS DATE)) AS INTEGER) AS ship_year, COUNT(*) AS rows
FROM line_records GROUP BY 1
"""
