"""Row filters of the report job, as DataFrame -> DataFrame functions.

Each keeps the rows its rule keeps and drops rows where the rule's column is
null.  Terms are matched as literal text; ``ignore_case`` lower-cases both
sides with Unicode rules, which folds Cyrillic too.  ``as_of`` may be a
date, ISO text or a date column (a per-row run day).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopek import labels
from kopek.functions.dates import as_date_column, month_start, trailing_start, yesterday
from kopek.functions.text import contains_any_ci, contains_ci

DateLike = Column | _dt.date | str


def keep_matching(df: DataFrame, col: str, term: str, ignore_case: bool = True) -> DataFrame:
    """Rows whose ``col`` contains ``term``."""
    hit = contains_ci(col, term) if ignore_case else F.col(col).contains(term)
    return df.filter(hit)


def exclude_matching(df: DataFrame, col: str, terms: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` contains none of ``terms`` in any case; null rows
    go too."""
    return df.filter(F.col(col).isNotNull() & ~contains_any_ci(col, terms))


def exclude_campaigns(df: DataFrame, terms: Sequence[str] = labels.EXCLUDED_CAMPAIGN_TERMS) -> DataFrame:
    """Rows of paid campaigns: the campaign is known and mentions no
    excluded term."""
    return exclude_matching(df, "campaign", terms)


def drop_earliest_day(df: DataFrame, date_text: str = "date", first_day: Column | None = None) -> DataFrame:
    """Drops the feed's partial first day: rows whose date text contains the
    smallest date text of the whole feed (found before any other filter),
    and rows without a date.  The smallest date is a scalar subquery."""
    if first_day is None:
        first_day = df.agg(F.min(date_text)).scalar()
    return df.filter(F.col(date_text).isNotNull() & ~F.col(date_text).contains(first_day))


def drop_current_day(df: DataFrame, as_of: DateLike, date_col: str = "date") -> DataFrame:
    """Drops the run day, whose rows are partial; later days stay."""
    return df.filter(F.col(date_col) != as_date_column(as_of))


def drop_from_current_day(df: DataFrame, as_of: DateLike, date_col: str = "date") -> DataFrame:
    """Keeps only days before the run day."""
    return df.filter(F.col(date_col) < as_date_column(as_of))


def since_date(df: DataFrame, history_from: DateLike, date_col: str = "date") -> DataFrame:
    """Rows on or after the history floor."""
    return df.filter(F.col(date_col) >= as_date_column(history_from))


def is_previous_day(as_of: DateLike, date_col: str = "date") -> Column:
    return F.col(date_col) == yesterday(as_date_column(as_of))


def is_month_to_date(as_of: DateLike, date_col: str = "date") -> Column:
    """From the first day of yesterday's month, with no upper bound."""
    return F.col(date_col) >= month_start(as_date_column(as_of))


def is_trailing_days(as_of: DateLike, days: int = labels.TRAILING_DAYS, date_col: str = "date") -> Column:
    """The ``days`` days that end yesterday, with no upper bound."""
    return F.col(date_col) >= trailing_start(as_date_column(as_of), days)


def previous_day(df: DataFrame, as_of: DateLike) -> DataFrame:
    return df.filter(is_previous_day(as_of))


def month_to_date(df: DataFrame, as_of: DateLike) -> DataFrame:
    return df.filter(is_month_to_date(as_of))


def trailing_days(df: DataFrame, as_of: DateLike, days: int = labels.TRAILING_DAYS) -> DataFrame:
    return df.filter(is_trailing_days(as_of, days))


def stack_feeds(*feeds: DataFrame) -> DataFrame:
    """Union by column name, repeats kept; a column missing from a feed is
    null in its rows."""
    out = feeds[0]
    for df in feeds[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
