"""Feeds as an earlier run saw them, and many run days in one job.

A run on day ``r`` sees the rows exported before ``r + 1`` day.  To compute
the reports of many run days at once, each raw row is copied once per run
day it can affect (a bounded fan-out: at most the length of the run-day
range) and every later step groups by ``run_day`` as an extra key.  The
outcome feed's first day, which depends on everything exported so far, is a
small per-run-day table joined by run day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek import labels
from kopek.functions.dates import DATE_PATTERN
from kopek.functions.text import strip_text
from kopek.sources.tables import GA, Feeds

RUN_DAY = "run_day"


def export_day() -> Column:
    """Calendar day of the export that delivered the row."""
    return F.to_date("exported_at")


def exported_by(df: DataFrame, run_day: _dt.date) -> DataFrame:
    """Rows exported before the end of ``run_day``.

    The bound is a constant, so the filter reaches the Parquet scan.
    """
    bound = F.lit(run_day + _dt.timedelta(days=1)).cast("timestamp_ntz")
    return df.filter(F.col("exported_at") < bound)


def row_date(feed: str) -> Column:
    """The row's date as the loaders read it, or null for unusable text."""
    text = strip_text("date", labels.GA_DATE_SUFFIX) if feed == GA else F.col("date")
    return F.try_to_date(text, DATE_PATTERN)


def run_day_range(spark: SparkSession, first: _dt.date, last: _dt.date) -> DataFrame:
    """One row per run day from ``first`` to ``last``."""
    days = (last - first).days + 1
    if days < 1:
        raise ValueError(f"empty run-day range {first} .. {last}")
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(RUN_DAY))


def crm_first_day_by_run_day(crm: DataFrame, run_days: DataFrame) -> DataFrame:
    """``run_day, first_day``: the smallest date text among outcome rows
    exported by each run day.

    The feed is first reduced to one minimum per export day (one row per
    day), then a running minimum over days gives each run day's value.
    """
    per_export = (
        crm.filter(F.col("date").isNotNull())
        .groupBy(export_day().alias("day"))
        .agg(F.min("date").alias("first_day"))
        .withColumn("is_run", F.lit(1))
    )
    runs = run_days.select(F.col(RUN_DAY).alias("day"), F.lit(None).cast("string").alias("first_day"), F.lit(2).alias("is_run"))
    # One row per calendar day: ordering them all in one window is cheap.
    w = Window.orderBy("day", "is_run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = per_export.unionByName(runs).withColumn("running", F.min("first_day").over(w))
    return timeline.filter(F.col("is_run") == 2).select(F.col("day").alias(RUN_DAY), F.col("running").alias("first_day"))


def fan_out(df: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """One copy of each row per run day in ``[lo, hi]``; none if lo > hi."""
    days = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    return df.withColumn(RUN_DAY, F.explode(days))


def expand_feeds(
    feeds: Feeds, first: _dt.date, last: _dt.date, last_run_for_date, first_run_for_date=None
) -> Feeds:
    """Copies each raw row to every run day in ``[first, last]`` that has
    exported it and whose reports can include its date.

    ``last_run_for_date(d)`` is the latest run day whose reports still read
    a row dated ``d``; ``first_run_for_date(d)``, if given, the earliest.
    """

    def expand(name: str, df: DataFrame) -> DataFrame:
        d = row_date(name)
        lo = F.greatest(F.lit(first), export_day())
        if first_run_for_date is not None:
            lo = F.greatest(lo, first_run_for_date(d))
        hi = F.least(F.lit(last), last_run_for_date(d))
        return fan_out(df, lo, hi)

    return feeds.map(expand)


def with_first_days(feeds: Feeds, expanded: Feeds, run_days: DataFrame) -> Feeds:
    """Adds each outcome copy's ``first_day`` for its run day."""
    first_days = crm_first_day_by_run_day(feeds.crm, run_days)
    # One row per run day; otherwise all copies of a run day would go to one task.
    crm = expanded.crm.join(F.broadcast(first_days), RUN_DAY)
    return Feeds(expanded.direct, expanded.ga, crm)

