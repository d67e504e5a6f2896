"""Run parameters shared by every job of one run."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kopek import labels
from kopek.functions.dates import as_date_column
from kopek.sources.tables import Feeds


def latest_export_day(feeds: Feeds) -> _dt.date:
    """The day of the latest export in any feed: the default run day.

    The daily job runs after the morning exports land, so the last export
    day is the day the run reports for.  Only the ``exported_at`` column is
    scanned, and each feed is reduced to one value before the union.
    """
    maxima = [df.agg(F.max("exported_at").alias("m")) for df in (feeds.direct, feeds.ga, feeds.crm)]
    row = maxima[0].unionByName(maxima[1]).unionByName(maxima[2]).agg(F.max("m").alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("the feeds hold no rows, so there is no run day")
    return row["m"].date()


@dataclass(frozen=True)
class RunParams:
    """One run's parameters, read once and used by every step."""

    as_of: _dt.date
    history_from: _dt.date = labels.DEFAULT_HISTORY_FROM

    @property
    def as_of_col(self) -> Column:
        return as_date_column(self.as_of)

    @property
    def yesterday(self) -> _dt.date:
        return self.as_of - _dt.timedelta(days=1)

    @property
    def month_start(self) -> _dt.date:
        """First day of the month of yesterday."""
        return self.yesterday.replace(day=1)

    @property
    def trailing_start(self) -> _dt.date:
        return self.as_of - _dt.timedelta(days=labels.TRAILING_DAYS)

    @property
    def history_from_col(self) -> Column:
        return as_date_column(self.history_from)


def resolve_params(
    feeds: Feeds,
    as_of: _dt.date | str | None = None,
    history_from: _dt.date | str | None = None,
) -> RunParams:
    """Fills a missing run day from the feeds and parses text dates."""
    if as_of is None:
        as_of = latest_export_day(feeds)
    elif isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    if history_from is None:
        history_from = labels.DEFAULT_HISTORY_FROM
    elif isinstance(history_from, str):
        history_from = _dt.date.fromisoformat(history_from)
    return RunParams(as_of, history_from)
