"""Loading the three raw feeds into typed, cleaned rows.

The two spend feeds are summed per raw key *before* cleaning: rows whose keys
differ only in case or in the ``-flayt`` suffix stay separate groups, and each
group's cost is cut to cents on its own.  This order changes values, so it is
kept.  Outcome rows are not grouped.

Every loader takes ``by``: extra key columns (such as a run day) carried
through every grouping, so many runs can be computed in one job.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopek import labels
from kopek.functions.dates import parse_date
from kopek.functions.money import apply_markup, cents_to_decimal, exact_amount
from kopek.functions.text import strip_text
from kopek.operators.filters import drop_earliest_day

RAW_KEYS = ("date", "campaign_name", "device", "source", "placement", "product")
DIMENSIONS = ("device", "source", "placement", "product")


def dated_since(raw: DataFrame, first: _dt.date) -> DataFrame:
    """Raw rows that can be dated ``first`` or later, found by their date text.

    Text is compared as text, so the filter reaches the Parquet scan and
    skips what was exported long before.  Of four-digit years no day is lost:
    ``2021-1-5``, which the loaders read too, sorts after ``2021-01-05``.
    Some earlier days may stay.
    """
    return raw.filter(F.col("date") >= first.isoformat())


def _sum0(c: Column) -> Column:
    """Sum where null counts as 0 and an all-null group gives 0."""
    return F.coalesce(F.sum(F.coalesce(c, F.lit(0))), F.lit(0))


def _fill_dimensions(raw: DataFrame) -> DataFrame:
    return raw.fillna(labels.MISSING_TEXT, subset=list(DIMENSIONS))


def load_direct(raw: DataFrame, by: Sequence[str] = (), fill_null_keys: bool = False) -> DataFrame:
    """Direct spend summed per raw key, then campaign and device lower-cased.

    Columns: ``date, campaign, device, source, placement, product,
    impressions, clicks, cost`` (cost ``decimal(28,6)``) plus ``by``.
    Rows with a null key are dropped; with ``fill_null_keys`` a null
    dimension becomes ``'0'`` instead.
    """
    if fill_null_keys:
        raw = _fill_dimensions(raw)
    keys = [*by, *RAW_KEYS]
    grouped = (
        raw.dropna(subset=list(RAW_KEYS))
        .groupBy(*keys)
        .agg(
            _sum0(F.col("impressions")).cast("bigint").alias("impressions"),
            _sum0(F.col("clicks")).cast("bigint").alias("clicks"),
            F.coalesce(F.sum(exact_amount("cost")), F.lit(0).cast("decimal(28,6)")).alias("cost"),
        )
    )
    return grouped.select(
        *by,
        parse_date("date").alias("date"),
        F.lower("campaign_name").alias("campaign"),
        F.lower("device").alias("device"),
        "source",
        "placement",
        "product",
        "impressions",
        "clicks",
        F.col("cost").cast("decimal(28,6)").alias("cost"),
    )


def load_ga(
    raw: DataFrame,
    by: Sequence[str] = (),
    fill_null_keys: bool = False,
    paid_medium: str = labels.GA_PAID_MEDIUM,
    markup=labels.GA_MARKUP,
) -> DataFrame:
    """Paid Google traffic summed per raw key, cleaned, with the agency markup.

    Keeps rows whose ``source_medium`` contains ``paid_medium`` (case
    sensitive).  After grouping: campaign lower-cased without ``-flayt``,
    device lower-cased, the date text without `` 00:00:00``, and cost
    multiplied by the markup and cut to cents.  Columns: ``date, campaign,
    device, source, placement, product, clicks, cost`` (``decimal(20,2)``)
    plus ``by``.
    """
    if fill_null_keys:
        raw = _fill_dimensions(raw)
    keys = [*by, *RAW_KEYS]
    grouped = (
        raw.filter(F.col("source_medium").contains(paid_medium))
        .dropna(subset=list(RAW_KEYS))
        .groupBy(*keys)
        .agg(
            _sum0(F.col("ga_clicks")).cast("bigint").alias("clicks"),
            F.coalesce(F.sum(exact_amount("ga_cost")), F.lit(0).cast("decimal(28,6)")).alias("raw_cost"),
        )
    )
    return grouped.select(
        *by,
        parse_date(strip_text("date", labels.GA_DATE_SUFFIX)).alias("date"),
        strip_text(F.lower("campaign_name"), labels.GA_CAMPAIGN_SUFFIX).alias("campaign"),
        F.lower("device").alias("device"),
        "source",
        "placement",
        "product",
        "clicks",
        cents_to_decimal(apply_markup("raw_cost", markup)).alias("cost"),
    )


def crm_first_day(raw: DataFrame) -> Column:
    """The smallest date text of the outcome feed, as a scalar subquery.

    Spark computes it once, with a partial and a final aggregate, before the
    rows that use it are scanned.
    """
    return raw.agg(F.min("date")).scalar()


def load_crm(
    raw: DataFrame,
    first_day: Column | None = None,
    clean_like_ga: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Outcome rows typed and lower-cased, without the feed's partial first day.

    Rows whose date text contains ``first_day`` (by default the feed's
    smallest date text) or is null are dropped; nothing is grouped.  With
    ``clean_like_ga`` the device is lower-cased and ``-flayt`` removed from
    the campaign, as for Google rows.  Columns: ``date, campaign, device,
    source, placement, product, goals, transactions, revenue``
    (``decimal(18,6)``) plus ``by``.
    """
    if first_day is None:
        first_day = crm_first_day(raw)
    campaign = F.lower("campaign_name")
    device = F.col("device")
    if clean_like_ga:
        campaign = strip_text(campaign, labels.GA_CAMPAIGN_SUFFIX)
        device = F.lower(device)
    kept = drop_earliest_day(raw, "date", first_day)
    return kept.select(
        *by,
        parse_date("date").alias("date"),
        campaign.alias("campaign"),
        device.alias("device"),
        "source",
        "placement",
        "product",
        F.col("goal").cast("bigint").alias("goals"),
        F.col("transactions").cast("bigint").alias("transactions"),
        exact_amount("transaction_revenue").alias("revenue"),
    )
