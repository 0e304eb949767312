"""Calendar helpers on zone-free (wall-clock) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_of(ts: Column | str) -> Column:
    return F.year(_c(ts)).cast("int")


def month_of(ts: Column | str) -> Column:
    return F.month(_c(ts)).cast("int")


def month_end(ts: Column | str) -> Column:
    """Last calendar day of the timestamp's month, as a date."""
    return F.last_day(F.to_date(_c(ts)))


def month_start(ts: Column | str) -> Column:
    """First calendar day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def wallclock_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 on the timestamp's own clock, in any session time zone."""
    c = _c(ts)
    return (F.unix_date(F.to_date(c)).cast("bigint") * 86_400
            + F.hour(c) * 3_600 + F.minute(c) * 60 + F.second(c))


def wallclock_micros(ts: Column | str) -> Column:
    """As ``wallclock_seconds``, in microseconds."""
    c = _c(ts)
    fraction = F.date_format(c, "SSSSSS").cast("bigint")
    return wallclock_seconds(c) * 1_000_000 + fraction


def month_number(ts: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1): consecutive months differ by one."""
    c = _c(ts)
    return F.year(c) * 12 + F.month(c) - 1
