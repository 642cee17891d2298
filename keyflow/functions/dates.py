"""Calendar dates and days since 1970-01-01."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_make_date(year: Column, month: Column, day: Column) -> Column:
    """The proleptic Gregorian date, or null when it does not exist."""
    month_ok = month.between(1, 12) & year.between(1, 9999)
    first = F.make_date(year, month, F.lit(1))
    return F.when(
        month_ok,
        F.when(day.between(1, F.dayofmonth(F.last_day(first))), F.make_date(year, month, day)),
    )


def epoch_days(year: Column, month: Column, day: Column) -> Column:
    """Days from 1970-01-01 to the date (negative before), null if impossible."""
    return F.unix_date(safe_make_date(year, month, day))

