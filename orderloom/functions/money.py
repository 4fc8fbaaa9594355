"""Exact decimal arithmetic for monetary amounts, rounding half away from zero (HALF_UP)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"
PRICE = "decimal(12,2)"
PLATFORM_SHARE = Decimal("0.1")


def platform_fee(amount_column: str, data_type: str = MONEY) -> Column:
    """Calculate the platform fee on ``amount_column``, rounded to the cent."""
    return F.round(F.col(amount_column) * PLATFORM_SHARE, 2).cast(data_type)


def total(amount_column: Column | str = "product_price") -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return F.zeroifnull(F.sum(amount_column)).cast(MONEY)


def mean_price() -> Column:
    """Return a group's mean price rounded to the cent, or null if it has no prices.

    ``avg`` keeps only six decimals, so double rounding would be off by a cent for some large groups.
    """
    return F.try_divide(F.sum("product_price"), F.count("product_price")).cast(PRICE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
