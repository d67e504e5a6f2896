"""The sparse fact table and the shared reporting rows.

A fact row holds either spend (Direct, Google) or outcomes (CRM), with zeros
for the other measures.  Inside the library cost is ``cost_cents`` (bigint);
``public_facts`` turns it into the exact ``decimal(20,2)`` cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopek import labels
from kopek.functions.dates import calendar_parts, iso_week_year
from kopek.functions.kpi import KPI_COLUMNS, kpi_columns
from kopek.functions.money import cents_to_decimal, cut_to_cents, cut_to_units
from kopek.functions.text import campaign_tokens, contains_ci
from kopek.operators.feeds import crm_first_day, load_crm, load_direct, load_ga
from kopek.operators.filters import drop_current_day, drop_from_current_day, exclude_campaigns, since_date, stack_feeds
from kopek.sources.tables import Feeds

FACT_KEYS = ("date", "campaign", "device", "source", "placement", "product")
TEXT_KEYS = ("campaign", "device", "source", "placement", "product")
MEASURES = ("impressions", "clicks", "cost_cents", "goals", "transactions", "revenue")
CALENDAR = ("year", "month", "day", "week", "weekday")
TOKENS = ("geo", "campaign_type", "campaign_subtype")


@dataclass(frozen=True)
class Rules:
    """Which variant of the report rules to apply.

    The default rules reproduce the long-standing report, slips included.
    ``corrected`` repairs them: null spend dimensions are kept as ``'0'``,
    outcome rows are cleaned like Google rows, dates after the run day are
    dropped, ``cpc`` is null without clicks, ``cps`` falls back to the cost,
    and the ISO week-numbering year is added.
    """

    corrected: bool = False


DEFAULT = Rules()
CORRECTED = Rules(corrected=True)


@dataclass(frozen=True)
class LoadedFeeds:
    direct: DataFrame
    ga: DataFrame
    crm: DataFrame


def load_feeds(
    feeds: Feeds,
    rules: Rules = DEFAULT,
    by: Sequence[str] = (),
    crm_first: Column | None = None,
) -> LoadedFeeds:
    """Runs the three feed loaders with one set of rules."""
    if crm_first is None:
        crm_first = crm_first_day(feeds.crm)
    return LoadedFeeds(
        load_direct(feeds.direct, by=by, fill_null_keys=rules.corrected),
        load_ga(feeds.ga, by=by, fill_null_keys=rules.corrected),
        load_crm(feeds.crm, first_day=crm_first, clean_like_ga=rules.corrected, by=by),
    )


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def fact_rows(loaded: LoadedFeeds, by: Sequence[str] = (), origin: bool = False) -> DataFrame:
    """The three loaded feeds in one fact schema, repeats kept.

    Cost is cut to cents and revenue to a whole number, row by row.  With
    ``origin`` a column ``origin`` names the feed of each row.
    """
    direct = loaded.direct.select(
        *by, *FACT_KEYS,
        F.col("impressions"), F.col("clicks"),
        cut_to_cents("cost").alias("cost_cents"),
        _zero().alias("goals"), _zero().alias("transactions"), _zero().alias("revenue"),
    )
    ga = loaded.ga.select(
        *by, *FACT_KEYS,
        _zero().alias("impressions"), F.col("clicks"),
        cut_to_cents("cost").alias("cost_cents"),
        _zero().alias("goals"), _zero().alias("transactions"), _zero().alias("revenue"),
    )
    crm = loaded.crm.select(
        *by, *FACT_KEYS,
        _zero().alias("impressions"), _zero().alias("clicks"), _zero().alias("cost_cents"),
        F.coalesce("goals", _zero()).alias("goals"),
        F.coalesce("transactions", _zero()).alias("transactions"),
        F.coalesce(cut_to_units("revenue"), _zero()).alias("revenue"),
    )
    if origin:
        direct = direct.withColumn("origin", F.lit("direct"))
        ga = ga.withColumn("origin", F.lit("ga"))
        crm = crm.withColumn("origin", F.lit("crm"))
    return stack_feeds(direct, ga, crm)


def build_facts(
    loaded: LoadedFeeds,
    as_of: Column,
    rules: Rules = DEFAULT,
    by: Sequence[str] = (),
    excluded_terms: Sequence[str] = labels.EXCLUDED_CAMPAIGN_TERMS,
    origin: bool = False,
) -> DataFrame:
    """The fact table: stacked feeds, exclusions, run-day drop, calendar, KPIs.

    Rows whose campaign is null or contains an excluded term are dropped, and
    so are rows dated ``as_of`` (with corrected rules, also later dates).
    Null text becomes ``'0'``.  Columns: ``by``, the fact keys, calendar
    parts, the six measures (cost as ``cost_cents``) and the row KPIs.
    """
    rows = exclude_campaigns(fact_rows(loaded, by, origin), excluded_terms)
    if rules.corrected:
        rows = drop_from_current_day(rows, as_of)
    else:
        rows = drop_current_day(rows, as_of)
    facts = rows.fillna(labels.MISSING_TEXT, subset=list(TEXT_KEYS))
    parts = calendar_parts("date")
    if rules.corrected:
        parts["week_year"] = iso_week_year("date")
    facts = facts.withColumns(parts)
    return facts.withColumns(kpi_columns(corrected=rules.corrected))


def calendar_columns(rules: Rules) -> tuple[str, ...]:
    if rules.corrected:
        return ("year", "month", "day", "week", "week_year", "weekday")
    return CALENDAR


def public_facts(facts: DataFrame, rules: Rules = DEFAULT, by: Sequence[str] = (), tokens: bool = False) -> DataFrame:
    """The fact columns as published: cost as exact ``decimal(20,2)``."""
    cols = [
        *by,
        "date",
        *calendar_columns(rules),
        *TEXT_KEYS,
        "impressions",
        "clicks",
        cents_to_decimal("cost_cents").alias("cost"),
        "goals",
        "transactions",
        "revenue",
        *KPI_COLUMNS,
    ]
    if tokens:
        cols.extend(TOKENS)
    return facts.select(*cols)


def reporting_rows(
    facts: DataFrame,
    history_from: Column,
    pandemic_term: str = labels.PANDEMIC_CAMPAIGN_TERM,
    pandemic_product: str = labels.PANDEMIC_PRODUCT,
) -> DataFrame:
    """The rows every report reads: history floor, product override, tokens.

    Rows dated before ``history_from`` are dropped.  The product becomes the
    pandemic label where the campaign mentions the pandemic in any case, and
    the campaign name is split into geo, type and subtype.
    """
    kept = since_date(facts, history_from)
    override = F.when(contains_ci("campaign", pandemic_term), F.lit(pandemic_product)).otherwise(
        F.col("product")
    )
    return kept.withColumn("product", override).withColumns(campaign_tokens("campaign"))
