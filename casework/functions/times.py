"""Date and time-of-day helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# HH:mm:ss with hour 00-23 and minute, second 00-59.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_time_of_day(col: str | Column) -> Column:
    """True when the text is a valid zero-padded time of day; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(TIME_OF_DAY_PATTERN)


def next_month(day: dt.date) -> dt.date:
    return dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end``; negative when they run backwards."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(e, s)


def as_date(value: dt.date | str | None) -> Column:
    """A date literal, or today when no reporting date is given."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
