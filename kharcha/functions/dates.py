"""Calendar expressions: weekday names, strict date parsing, month labels and
the Monday-first month layout used by the heatmaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Pattern of each month label style: 'Mar 2024', 'March 2024', 'March'.
PERIOD_PATTERNS = {"short": "MMM yyyy", "long": "MMMM yyyy", "month": "MMMM"}


def weekday_name(col: Column) -> Column:
    """Full English weekday name of a date, such as ``Thursday``."""
    return F.date_format(col, "EEEE")


def parse_iso_date(col: Column) -> Column:
    """Parse exact ``yyyy-MM-dd`` text of a real calendar day, else NULL.

    Padding, a time part, a bare year or an impossible day such as
    ``2019-02-30`` all give NULL; a plain cast would accept some of them.
    """
    return F.when(col.rlike(_ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def date_parts(col: Column) -> dict[str, Column]:
    """Calendar fields of a date: ``year``, ``month`` and ``day_of_month``."""
    return {"year": F.year(col), "month": F.month(col), "day_of_month": F.dayofmonth(col)}


def as_date(value) -> dt.date:
    """Accept a ``date`` or ISO text for a date parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next month."""
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt


def in_range(col: Column, first: dt.date, end: dt.date) -> Column:
    """``first <= col < end`` written as a range, so Parquet can skip row groups."""
    return (col >= F.lit(first)) & (col < F.lit(end))


def in_month(col: Column, year: int, month: int) -> Column:
    first, nxt = month_bounds(year, month)
    return in_range(col, first, nxt)


def period_label(year: Column, month: Column, style: str = "short") -> Column:
    """Month label in one of the styles of ``PERIOD_PATTERNS``."""
    return F.date_format(F.make_date(year, month, F.lit(1)), PERIOD_PATTERNS[style])


def joined_label(col: Column) -> Column:
    """12-hour join-time label, such as ``05 Dec 2023, 12:07 AM``."""
    # Clock time comes from the value's own fields, as formatting a zone-free time would shift it in some session zones.
    hour = F.lpad((F.pmod(F.hour(col) + 11, F.lit(12)) + 1).cast("string"), 2, "0")
    half = F.when(F.hour(col) < 12, "AM").otherwise("PM")
    minute = F.lpad(F.minute(col).cast("string"), 2, "0")
    return F.concat(F.date_format(col.cast("date"), "dd MMM yyyy"), F.lit(", "), hour, F.lit(":"), minute, F.lit(" "), half)


def first_weekday(month_start: Column) -> Column:
    """Weekday of the 1st, Monday = 0 to Sunday = 6."""
    return F.weekday(month_start)


def days_in_month(month_start: Column) -> Column:
    return F.dayofmonth(F.last_day(month_start))


def week_rows(month_start: Column) -> Column:
    """Number of Monday-first week rows: ceil((first weekday + days) / 7)."""
    return F.floor((first_weekday(month_start) + days_in_month(month_start) + F.lit(6)) / F.lit(7)).cast("int")
