"""Date, report period and timestamp helpers, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value that the order systems use for a missing birthday.
UNKNOWN_BIRTHDAY = date(1900, 1, 1)


def stamp(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, matching the type of ``load_dttm``."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"Load stamps carry no time zone, but got {timestamp}")
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day(value: date) -> Column:
    """Return ``value`` as a date literal."""
    return F.lit(value.isoformat()).cast("date")


def is_dated() -> Column:
    """Check whether an order has a creation date and can therefore be assigned to a month."""
    return F.isnotnull("order_created_date")


def created_month() -> Column:
    """Truncate the order creation date to ``month``, which is cheaper to group by than a string."""
    return F.trunc("order_created_date", "month").alias("month")


def period(column: Column | str) -> Column:
    """Format a date as a ``yyyy-MM`` report period."""
    return F.date_format(column, "yyyy-MM")


def periods_between(first: str, last: str) -> list[str]:
    """List the ``yyyy-MM`` report periods from ``first`` to ``last``, inclusive."""
    start, end = (datetime.strptime(text, "%Y-%m") for text in (first, last))
    if end < start:
        raise ValueError(f"The range from {first} to {last} holds no period")
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{month // 12:04d}-{month % 12 + 1:02d}" for month in months]


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months between two month-start dates."""
    return F.months_between(end, start).cast("int")


def completion_days() -> Column:
    """Return days from order creation to completion, possibly negative; null if either is null."""
    return F.datediff("order_completion_date", "order_created_date")


def known_birthday(column: Column | str) -> Column:
    """Return the birthday, replacing the ``UNKNOWN_BIRTHDAY`` sentinel with null."""
    return F.nullif(column, day(UNKNOWN_BIRTHDAY))


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Return whole years between two dates; 29 February rolls over to 1 March in non-leap years."""
    before_anniversary = F.month(end) * 100 + F.day(end) < F.month(start) * 100 + F.day(
        start
    )
    return F.year(end) - F.year(start) - before_anniversary.cast("int")
