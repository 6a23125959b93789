"""Date parsing, calendar parts and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quench.functions.text import strip

# The mart's calendar and the date staff ages are taken at.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2009, 12, 31)
STAFF_AGE_DATE = dt.date(2009, 12, 31)

DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
YEAR_FIRST_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_year_first(text: Column) -> Column:
    """Date written yyyy-M-d that names a real calendar day, else null (no trimming)."""
    return F.when(text.rlike(YEAR_FIRST_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def parse_day_first(text: Column) -> Column:
    """A customer birth date: d/M/yyyy or yyyy-M-d after trimming, a real day, else null.

    Two-digit years, month-first dates whose month exceeds 12, impossible days
    such as 31/02/1980 and words such as 'unknown' give null.
    """
    cleaned = strip(text)
    return F.coalesce(
        F.when(cleaned.rlike(DAY_FIRST_PATTERN), F.try_to_date(cleaned, "d/M/yyyy")),
        parse_year_first(cleaned),
    )


def completed_years(birth: Column, on: Column) -> Column:
    """Whole years from ``birth`` to ``on``: year difference, minus one before the birthday.

    The birthday test compares (month, day) pairs, so a 29 February birthday is
    reached on 1 March in other years, and the age is negative when the birth
    follows ``on``.  Null when either date is null.
    """
    before_birthday = (F.month(on) * 100 + F.dayofmonth(on)) < (
        F.month(birth) * 100 + F.dayofmonth(birth)
    )
    return (F.year(on) - F.year(birth) - before_birthday.cast("int")).cast("int")


def year_month(ts: Column) -> Column:
    """'yyyy-MM' month of a date or timestamp."""
    return F.date_format(ts, "yyyy-MM")


def sale_day(ts: Column) -> Column:
    """Calendar date of a zone-less sale time."""
    return ts.cast("date")


def date_literal(value: dt.date) -> Column:
    return F.lit(value).cast("date")
