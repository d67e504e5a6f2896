"""Data-quality audits of the raw feeds and the fact table.

Each audit is a single aggregation (or a classification plus a write) over
whole feeds; none joins large tables.  Matching outcomes to spend is done
by grouping both on the shared key in one shuffle instead of a join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek import labels
from kopek.functions.dates import DATE_PATTERN
from kopek.functions.money import cents_to_decimal, exact_amount
from kopek.functions.text import contains_any_ci, first_term, strip_text
from kopek.operators.facts import DEFAULT, FACT_KEYS, build_facts, fact_rows, load_feeds
from kopek.plans.context import resolve_params
from kopek.session import work_dir
from kopek.sources.tables import CRM, DIRECT, FEED_AMOUNT, GA, Feeds, read_feeds

ACCEPTED = "accepted"
REASONS = ("null_date", "bad_date", "first_crm_day", "not_paid", "null_key", "excluded_campaign", "run_day")


def _date_text(feed: str) -> Column:
    """The feed's date text as the loaders read it."""
    if feed == GA:
        return strip_text("date", labels.GA_DATE_SUFFIX)
    return F.col("date")


def _parsed_date(feed: str) -> Column:
    return F.try_to_date(_date_text(feed), DATE_PATTERN)


def rejection_reason(
    feed: str,
    as_of: Column,
    crm_first: Column | None = None,
    excluded_terms: Sequence[str] = labels.EXCLUDED_CAMPAIGN_TERMS,
) -> Column:
    """The first reason the report job drops or cannot use a raw row, or
    ``accepted``.

    In order: null date, date text that is no year-month-day, the outcome
    feed's partial first day, unpaid Google traffic, a null key, an excluded
    campaign, and the run day itself.  Null measures are no reason.
    """
    parsed = _parsed_date(feed)
    null_key = F.col("campaign_name").isNull()
    if feed in (DIRECT, GA):
        for c in ("device", "source", "placement", "product"):
            null_key = null_key | F.col(c).isNull()
    expr = F.when(F.col("date").isNull(), "null_date").when(parsed.isNull(), "bad_date")
    if feed == CRM:
        expr = expr.when(F.col("date") == crm_first, "first_crm_day")
    if feed == GA:
        paid = F.coalesce(F.col("source_medium").contains(labels.GA_PAID_MEDIUM), F.lit(False))
        expr = expr.when(~paid, "not_paid")
    expr = (
        expr.when(null_key, "null_key")
        .when(contains_any_ci("campaign_name", excluded_terms), "excluded_campaign")
        .when(parsed == as_of, "run_day")
    )
    return expr.otherwise(ACCEPTED)


def classify_feeds(feeds: Feeds, as_of: Column) -> dict[str, DataFrame]:
    """Every raw row of each feed with its ``reason``."""
    crm_first = feeds.crm.agg(F.min("date")).scalar()
    return {
        name: df.withColumn("reason", rejection_reason(name, as_of, crm_first if name == CRM else None))
        for name, df in feeds.by_name().items()
    }


def write_validation(feeds: Feeds, as_of: Column, out_dir: str) -> dict[str, str]:
    """Writes each feed's rows once, partitioned by reason.

    ``<out_dir>/<feed>/reason=accepted`` holds the accepted rows, the other
    reason folders the quarantined ones.  Returns the table path per feed.
    """
    paths = {}
    for name, df in classify_feeds(feeds, as_of).items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").partitionBy("reason").parquet(path)
        paths[name] = path
    return paths


def validation_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Quarantined rows per feed and reason, from the written tables."""
    parts = []
    for name, path in paths.items():
        counted = spark.read.parquet(path).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(name).alias("feed"), "reason", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("reason") != ACCEPTED)


def validate_feeds(
    spark: SparkSession, folder: str, as_of: _dt.date | str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Quarantines unusable raw rows and counts them by feed and reason.

    Accepted and quarantined rows are written under ``out_dir`` (by default
    a new folder under the checkpoint folder); the counts are read back from
    the written tables, so the feeds are scanned once.
    """
    feeds = read_feeds(spark, folder)
    params = resolve_params(feeds, as_of)
    out_dir = out_dir or work_dir(spark, "validate_feeds")
    return validation_counts(spark, write_validation(feeds, params.as_of_col, out_dir))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows: groups of equal rows (nulls equal) seen twice or
    more, and the extra copies they hold.  Always one row."""
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    return counts.agg(
        F.count(F.lit(1)).alias("repeated_groups"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def feed_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows in each raw feed, one row per feed."""
    parts = [
        repeated_rows(df).select(F.lit(name).alias("feed"), "repeated_groups", "extra_rows")
        for name, df in read_feeds(spark, folder).by_name().items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def excluded_campaigns(
    spark: SparkSession, folder: str, terms: Sequence[str] = labels.EXCLUDED_CAMPAIGN_TERMS
) -> DataFrame:
    """Campaigns that the exclusion terms remove, with what they take along.

    Over all loaded rows of every date.  ``term`` is the first term the
    campaign contains; cost and revenue are cut per row before summing.
    """
    rows = fact_rows(load_feeds(read_feeds(spark, folder)))
    hit = rows.filter(F.col("campaign").isNotNull() & contains_any_ci("campaign", terms))
    sums = hit.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("clicks", "cost_cents", "goals", "transactions", "revenue")],
    )
    return sums.select(
        "campaign",
        first_term("campaign", terms).alias("term"),
        "rows",
        F.col("clicks").cast("bigint").alias("clicks"),
        cents_to_decimal("cost_cents").alias("cost"),
        F.col("goals").cast("bigint").alias("goals"),
        F.col("transactions").cast("bigint").alias("transactions"),
        F.col("revenue").cast("bigint").alias("revenue"),
    )


def unmatched_outcome_rows(facts: DataFrame) -> DataFrame:
    """Per date, outcome rows without a spend row of the same key.

    ``facts`` carries an ``origin`` column.  Spend and outcomes are grouped
    together on the full key in one shuffle; a key is matched when it holds
    any spend row.
    """
    is_crm = F.col("origin") == "crm"
    per_key = facts.groupBy(*FACT_KEYS).agg(
        F.sum(F.when(~is_crm, 1).otherwise(0)).alias("spend_rows"),
        F.sum(F.when(is_crm, 1).otherwise(0)).alias("crm_rows"),
        F.sum(F.when(is_crm, F.col("goals")).otherwise(0)).alias("goals"),
        F.sum(F.when(is_crm, F.col("transactions")).otherwise(0)).alias("transactions"),
        F.sum(F.when(is_crm, F.col("revenue")).otherwise(0)).alias("revenue"),
    )
    unmatched = F.col("spend_rows") == 0
    per_day = per_key.filter(F.col("crm_rows") > 0).groupBy("date").agg(
        F.sum("crm_rows").cast("bigint").alias("crm_rows"),
        F.sum(F.when(unmatched, F.col("crm_rows")).otherwise(0)).cast("bigint").alias("unmatched_rows"),
        F.sum(F.when(unmatched, F.col("goals")).otherwise(0)).cast("bigint").alias("unmatched_goals"),
        F.sum(F.when(unmatched, F.col("transactions")).otherwise(0)).cast("bigint").alias("unmatched_transactions"),
        F.sum(F.when(unmatched, F.col("revenue")).otherwise(0)).cast("bigint").alias("unmatched_revenue"),
    )
    return per_day


def unmatched_outcomes(spark: SparkSession, folder: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Per day, how many outcome fact rows have no spend fact row with the
    same date, campaign, device, source, placement and product."""
    feeds = read_feeds(spark, folder)
    params = resolve_params(feeds, as_of)
    facts = build_facts(load_feeds(feeds), params.as_of_col, DEFAULT, origin=True)
    return unmatched_outcome_rows(facts)


def lag_profile(feed: str, df: DataFrame) -> DataFrame:
    """Rows and amounts of one feed by days between date and export."""
    parsed = _parsed_date(feed)
    dated = df.select(
        parsed.alias("d"),
        F.to_date("exported_at").alias("export_day"),
        exact_amount(FEED_AMOUNT[feed]).alias("amount"),
    ).filter(F.col("d").isNotNull())
    return dated.groupBy(F.datediff("export_day", "d").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,6)").alias("amount"),
    ).select(F.lit(feed).alias("feed"), "lag_days", "rows", "amount")


def late_rows_by_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late rows arrive: rows and amounts per feed and lag in days."""
    parts = [lag_profile(name, df) for name, df in read_feeds(spark, folder).by_name().items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

