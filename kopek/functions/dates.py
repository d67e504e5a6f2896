"""Date parsing, calendar parts and the report periods of a run day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day text; unpadded month and day are accepted.
DATE_PATTERN = "yyyy-M-d"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_column(value: Column | _dt.date | str) -> Column:
    """A run-day parameter as a date column (a literal or a per-row column)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def parse_date(c: Column | str) -> Column:
    """Parses year-month-day text; other text fails the job (ANSI mode)."""
    return F.to_date(_col(c), DATE_PATTERN)


def try_parse_date(c: Column | str) -> Column:
    """Parses year-month-day text; other text gives null."""
    return F.try_to_date(_col(c), DATE_PATTERN)


def calendar_parts(date_col: Column | str = "date") -> dict[str, Column]:
    """Calendar year, month, day of month, ISO week and weekday (Monday 0)."""
    d = _col(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "weekday": F.weekday(d),
    }


def iso_week_year(date_col: Column | str = "date") -> Column:
    """The ISO week-numbering year that the date's week belongs to."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date_col)).cast("int")


def yesterday(as_of: Column) -> Column:
    return F.date_sub(as_of, 1)


def month_start(as_of: Column) -> Column:
    """First day of the month of yesterday."""
    return F.trunc(yesterday(as_of), "month")


def trailing_start(as_of: Column, days: int) -> Column:
    """First day of the ``days`` days that end yesterday."""
    return F.date_sub(as_of, days)


def report_dates(as_of: Column | _dt.date | str, days: int = 7) -> dict[str, Column]:
    """The dates a run reports against: the run day, yesterday, the first
    day of the trailing period and the first day of yesterday's month."""
    a = as_date_column(as_of)
    return {
        "today": a,
        "yesterday": yesterday(a),
        "trailing_start": trailing_start(a, days),
        "month_start": month_start(a),
    }
