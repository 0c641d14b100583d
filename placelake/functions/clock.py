"""Clock-time and calendar column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight of a timestamp's wall-clock value."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def split_hms(seconds: Column) -> tuple[Column, Column, Column]:
    """Mean seconds since midnight to floored hour, minute and second."""
    hour = F.floor(seconds / 3600)
    minute = F.floor(F.pmod(seconds, F.lit(3600)) / 60)
    second = F.floor(F.pmod(seconds, F.lit(60)))
    return hour, minute, second


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, as a timestamp difference (stays positive past midnight)."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3.6e9)


def parse_date(col: Column, fmt: str = "M/d/yyyy") -> Column:
    """Date text to a date, NULL when it does not parse."""
    return F.try_to_date(col, fmt)
