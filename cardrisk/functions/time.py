"""Time parsing and calendar expressions.

All timestamps are wall-clock ``timestamp_ntz`` values; no time zone is
involved, so results do not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` after trimming blanks, else null.

    Other layouts (slashes, day-month-year, missing seconds) and impossible
    dates such as 30 February give null instead of an error.
    """
    s = F.trim(_col(text))
    # Second 60 is the start of the next minute, which a cast refuses.
    leap = F.concat(F.substring(s, 1, 17), F.lit("59")).try_cast("timestamp_ntz") + F.expr("INTERVAL '1' SECOND")
    parsed = F.when(s.endswith(":60"), leap).otherwise(s.try_cast("timestamp_ntz"))
    return F.when(s.rlike(EVENT_TIME_PATTERN), parsed)


def parse_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` exactly, else null (``0000-00-00``, ``unknown``, no dashes)."""
    s = _col(text)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour (the hour dimension's natural key)."""
    return F.date_trunc("hour", _col(ts))


def day_of_week_sunday0(ts: Column | str) -> Column:
    """Day of week with 0 = Sunday … 6 = Saturday (warehouse convention)."""
    return F.dayofweek(_col(ts)) - 1


def day_of_week_monday0(ts: Column | str) -> Column:
    """Day of week with 0 = Monday … 6 = Sunday (feature convention)."""
    return F.weekday(_col(ts))


def day_name(ts: Column | str) -> Column:
    """Full English weekday name without padding."""
    return F.date_format(_col(ts), "EEEE")


def month_name(ts: Column | str) -> Column:
    """Full English month name without padding."""
    return F.date_format(_col(ts), "MMMM")


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact minutes from ``earlier`` to ``later`` (microsecond precision)."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return micros / F.lit(60_000_000.0)


def hour_key(ts: Column | str) -> Column:
    """Hour as a sortable number yyyyMMddHH (for example 2024063015)."""
    return F.date_format(_col(ts), "yyyyMMddHH").cast("long")
