"""Date parsing for text date columns.

Two policies: ``strict_iso_date`` fails the job on text that is not a
``yyyy-MM-dd`` date, for inputs that must be clean; ``calendar_date`` returns
null for text that is not a real date, for inputs that are known to be dirty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LOOSE_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def calendar_date(text: Column) -> Column:
    """A four-digit year, month and day of one or two digits, joined by hyphens,
    forming a real date; null for anything else (spaces, times, other layouts)."""
    return F.when(text.rlike(LOOSE_DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def strict_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null stays null; anything else fails the job."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return (
        F.when(text.isNull(), F.lit(None).cast("date"))
        .when(text.rlike(ISO_DATE_PATTERN) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("malformed date: "), text)).cast("date"))
    )


def iso_date_literal(value: str) -> Column:
    """A ``yyyy-MM-dd`` parameter as a date literal, checked on the driver."""
    import datetime

    return F.lit(datetime.date.fromisoformat(value))
