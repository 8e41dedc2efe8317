"""Exact money arithmetic.

Prices are stored as doubles with at most two decimals. Summing them as
doubles makes the result depend on the order of addition, which differs
between runs and partitionings. These helpers move to decimals for the sum
and back to a double at the end, so the result is the exact sum, rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(18,2)"
RATE = "decimal(6,4)"


def price(col: Column | str) -> Column:
    return F.col(col).cast(PRICE) if isinstance(col, str) else col.cast(PRICE)


def discounted(price_col: Column | str, discount_col: Column | str) -> Column:
    """``price * (1 - discount)`` as an exact decimal."""
    disc = F.col(discount_col) if isinstance(discount_col, str) else discount_col
    return price(price_col) * (F.lit(1).cast(RATE) - disc.cast(RATE))


def exact_sum(value: Column) -> Column:
    """Sum of decimal values, returned as a double."""
    return F.sum(value).cast("double")
