"""Batch jobs over a folder of raw feeds.

Each job takes a Spark session and the folder holding the three feed tables,
plus optional run parameters, and returns a lazy DataFrame.  Without an
explicit ``as_of`` the run day is the day of the latest export in the feeds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek.functions.dates import calendar_parts as calendar_columns
from kopek.functions.dates import iso_week_year
from kopek.operators.aggregate import REPORT_MEASURES, sum_measures
from kopek.operators.facts import (
    CORRECTED,
    DEFAULT,
    TOKENS,
    Rules,
    build_facts,
    load_feeds,
    public_facts,
    reporting_rows,
)
from kopek.operators.feeds import crm_first_day, dated_since, load_crm, load_direct, load_ga
from kopek.plans import reports as R
from kopek.plans.context import RunParams, resolve_params
from kopek.session import work_dir
from kopek.sources.tables import Feeds, read_feeds

DateArg = _dt.date | str | None


def open_run(spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None):
    """The feeds in ``folder`` and the run parameters, the run day filled in
    from the feeds when not given."""
    feeds = read_feeds(spark, folder)
    return feeds, resolve_params(feeds, as_of, history_from)


def facts_of(feeds: Feeds, params: RunParams, rules: Rules = DEFAULT) -> DataFrame:
    """Internal fact rows (cost in cents) for one run."""
    return build_facts(load_feeds(feeds, rules), params.as_of_col, rules)


def reporting_facts_of(
    feeds: Feeds, params: RunParams, rules: Rules = DEFAULT, first: _dt.date | None = None
) -> DataFrame:
    """Internal reporting rows (cost in cents) for one run.

    With ``first``, older raw rows are not read, and rows of older days may be
    missing.
    """
    crm_first = crm_first_day(feeds.crm)
    if first is not None:
        feeds = feeds.map(lambda _name, df: dated_since(df, first))
    facts = build_facts(load_feeds(feeds, rules, crm_first=crm_first), params.as_of_col, rules)
    return reporting_rows(facts, params.history_from_col)


# Feed loads -----------------------------------------------------------------


def load_direct_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Direct spend summed per raw key, campaign and device lower-cased."""
    return load_direct(read_feeds(spark, folder).direct)


def load_ga_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Paid Google spend summed per raw key, cleaned, with the agency markup."""
    return load_ga(read_feeds(spark, folder).ga)


def load_crm_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome rows without the feed's partial first day."""
    return load_crm(read_feeds(spark, folder).crm)


# Fact tables ----------------------------------------------------------------


def fact_table(spark: SparkSession, folder: str, as_of: DateArg = None) -> DataFrame:
    """All feed rows with calendar parts and row KPIs, before the history
    floor and the product override."""
    feeds, params = open_run(spark, folder, as_of)
    return public_facts(facts_of(feeds, params))


def fact_table_corrected(spark: SparkSession, folder: str, as_of: DateArg = None) -> DataFrame:
    """The fact table under the corrected rules, with the ISO week year."""
    feeds, params = open_run(spark, folder, as_of)
    return public_facts(facts_of(feeds, params, CORRECTED), CORRECTED)


def reporting_facts(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """The shared reporting rows: history floor, product override, tokens."""
    feeds, params = open_run(spark, folder, as_of, history_from)
    return public_facts(reporting_facts_of(feeds, params), tokens=True)


def campaign_tokens(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Campaign dimension: geo, type and subtype of each reporting campaign,
    with its number of reporting rows."""
    feeds, params = open_run(spark, folder, as_of, history_from)
    rows = reporting_facts_of(feeds, params)
    return rows.groupBy("campaign").agg(
        *[F.first(t).alias(t) for t in TOKENS], F.count(F.lit(1)).alias("rows")
    )


def calendar_parts(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Calendar dimension of the reporting dates, with the ISO week year."""
    feeds, params = open_run(spark, folder, as_of, history_from)
    dates = reporting_facts_of(feeds, params).select("date").distinct()
    parts = [c.alias(n) for n, c in calendar_columns("date").items()]
    return dates.select("date", *parts, iso_week_year("date").alias("iso_year"))


# Reports --------------------------------------------------------------------


def _run_report(spark, folder, as_of, history_from, builder, **options) -> DataFrame:
    """A report over all days."""
    feeds, params = open_run(spark, folder, as_of, history_from)
    return builder(reporting_facts_of(feeds, params), **options).ordered()


def _period_report(spark, folder, as_of, history_from, builder, period: str, **options) -> DataFrame:
    """A report over the days from the run's date named ``period`` on."""
    feeds, params = open_run(spark, folder, as_of, history_from)
    facts = reporting_facts_of(feeds, params, first=getattr(params, period))
    return builder(facts, params.as_of_col, **options).ordered()


def daily_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Daily totals and KPIs, latest day first."""
    return _run_report(spark, folder, as_of, history_from, R.daily)

def daily_yandex_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Daily totals of Yandex rows, with the coarse cost-per-revenue figure."""
    return _run_report(spark, folder, as_of, history_from, R.daily_yandex)

def daily_google_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Daily totals of Google rows."""
    return _run_report(spark, folder, as_of, history_from, R.daily_google)

def source_mtd_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Month-to-date totals per traffic source."""
    return _period_report(spark, folder, as_of, history_from, R.source_mtd, "month_start")

def product_day_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Yesterday's totals per product."""
    return _period_report(spark, folder, as_of, history_from, R.product_day, "yesterday")

def source_product_daily(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Yesterday's totals per traffic source and product."""
    return _period_report(spark, folder, as_of, history_from, R.source_product_day, "yesterday")

def product_mtd_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Month-to-date totals per product, highest cost first."""
    return _period_report(spark, folder, as_of, history_from, R.product_mtd, "month_start")

def product_comparison(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Per product, yesterday beside month to date."""
    return _period_report(spark, folder, as_of, history_from, R.product_comparison, "month_start")

def unclassified_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Yesterday's unclassified campaigns, highest cost first."""
    return _period_report(spark, folder, as_of, history_from, R.unclassified, "yesterday")

def unclassified_report_corrected(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Yesterday's campaigns whose product is exactly the unclassified label."""
    return _period_report(spark, folder, as_of, history_from, R.unclassified, "yesterday", exact_label=True)

def weekly_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Totals per calendar year and ISO week, latest week first."""
    return _run_report(spark, folder, as_of, history_from, R.weekly)

def weekly_report_iso_year(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Totals per ISO week-numbering year and ISO week."""
    return _run_report(spark, folder, as_of, history_from, R.weekly, iso_year=True)

def monthly_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Totals per calendar month, latest first."""
    return _run_report(spark, folder, as_of, history_from, R.monthly)

def campaign_day_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Yesterday per source and campaign, classified products only."""
    return _period_report(spark, folder, as_of, history_from, R.campaign_day, "yesterday")

def campaign_week_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Last seven days per source and campaign, classified products only."""
    return _period_report(spark, folder, as_of, history_from, R.campaign_week, "trailing_start")

def campaign_comparison(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Per source and campaign, yesterday beside the last seven days."""
    return _period_report(spark, folder, as_of, history_from, R.campaign_comparison, "trailing_start")

def campaign_comparison_corrected(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Campaign comparison leaving out only the exact unclassified label, periods ending yesterday."""
    return _period_report(spark, folder, as_of, history_from, R.campaign_comparison, "trailing_start", exact_label=True, bounded=True)

def detail_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Finest-grain totals per day and key, spend and outcomes on one row."""
    return _run_report(spark, folder, as_of, history_from, R.detail)


def geo_type_report(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Month-to-date totals per campaign geo and campaign type."""
    return _period_report(spark, folder, as_of, history_from, R.geo_type, "month_start")


def monthly_cube(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Monthly totals and campaign counts per source, placement, product and device, with all subtotals."""
    feeds, params = open_run(spark, folder, as_of, history_from)
    return R.monthly_cube(reporting_facts_of(feeds, params))


def cpo_change_drivers(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """How far each campaign moved the cost per goal from one month to the next."""
    feeds, params = open_run(spark, folder, as_of, history_from)
    path = f"{work_dir(spark, 'cpo_change_drivers')}/sums"
    sums = reporting_facts_of(feeds, params).groupBy("year", "month", *R.DRIVER_KEYS).agg(*sum_measures())
    sums.write.parquet(path)
    return R.cpo_change_drivers(spark.read.parquet(path))


def daily_report_display(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """The daily report in display text, numbered in report order."""
    feeds, params = open_run(spark, folder, as_of, history_from)
    report = R.daily(reporting_facts_of(feeds, params))
    return report.display()


# Digest -----------------------------------------------------------------------

# Sections of the daily summary: report and row limit (None: all rows).
DIGEST_SECTIONS = (
    ("daily_report", 14),
    ("daily_yandex_report", 14),
    ("daily_google_report", 14),
    ("weekly_report", None),
    ("monthly_report", None),
    ("source_mtd_report", None),
    ("product_comparison", 20),
    ("unclassified_report", 25),
    ("campaign_comparison", 50),
)


def digest_reports(
    facts: DataFrame, params: RunParams, rules: Rules = DEFAULT, repaired: bool = False, campaigns: DataFrame | None = None
) -> dict:
    """The nine digest reports of one run, by section name.

    The two campaign reports are made from ``campaigns``, if given; then
    ``facts`` needs no campaigns.
    ``repaired`` applies the report repairs of the corrected run: the exact
    unclassified label, campaign periods ending yesterday, ISO week years.
    """
    a = params.as_of_col
    campaigns = facts if campaigns is None else campaigns
    return {
        "daily_report": R.daily(facts, rules),
        "daily_yandex_report": R.daily_yandex(facts, rules),
        "daily_google_report": R.daily_google(facts, rules),
        "weekly_report": R.weekly(facts, rules, iso_year=repaired),
        "monthly_report": R.monthly(facts, rules),
        "source_mtd_report": R.source_mtd(facts, a, rules),
        "product_comparison": R.product_comparison(facts, a, rules),
        "unclassified_report": R.unclassified(campaigns, a, rules, exact_label=repaired),
        "campaign_comparison": R.campaign_comparison(campaigns, a, rules, exact_label=repaired, bounded=repaired),
    }


def build_digest(reports: dict) -> DataFrame:
    """The digest as one long table of display text.

    Each section takes the first rows of its report, numbers them, formats
    them and unpivots every column into ``column_name, value`` rows.
    """
    parts = []
    for no, (name, limit) in enumerate(DIGEST_SECTIONS, start=1):
        shown = reports[name].display(limit)
        value_cols = [c for c in shown.columns if c != "row_no"]
        long = shown.unpivot(["row_no"], value_cols, "column_name", "value")
        parts.append(
            long.select(
                F.lit(no).alias("section_no"),
                F.lit(name).alias("section"),
                "row_no",
                "column_name",
                "value",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def detail_sums(rows: DataFrame) -> DataFrame:
    """Summed measures per finest reporting key (day, campaign, device,
    source, placement, product).

    Every report is a coarser sum of these, since all measures are additive
    and every report filter is on columns of this grain.
    """
    return rows.groupBy(*R.DETAIL_KEYS).agg(*sum_measures())


def report_digest(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """The daily summary mail's content as one long table.

    The nine reports share one pass over the feeds: the detail sums are
    written once as a table under the checkpoint folder, and each report
    sums them further.
    """
    feeds, params = open_run(spark, folder, as_of, history_from)
    path = f"{work_dir(spark, 'report_digest')}/detail_sums"
    detail_sums(reporting_facts_of(feeds, params)).write.mode("overwrite").parquet(path)
    return build_digest(digest_reports(spark.read.parquet(path), params))


# Checks -----------------------------------------------------------------------


def report_totals_check(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """Totals of the reporting rows and of four reports built from them.

    Each report is aggregated independently, then summed; ``matches`` is
    true where a report's five totals equal those of the reporting rows.
    """
    feeds, params = open_run(spark, folder, as_of, history_from)
    facts = reporting_facts_of(feeds, params)
    base = public_facts(facts, tokens=True)
    tables = {
        "reporting_facts": base,
        "daily_report": R.daily(facts).frame,
        "weekly_report": R.weekly(facts).frame,
        "monthly_report": R.monthly(facts).frame,
        "detail_report": R.detail(facts).frame,
    }
    rows = None
    for name, df in tables.items():
        t = df.agg(
            *[F.coalesce(F.sum(m), F.lit(0)).cast("decimal(20,2)" if m == "cost" else "bigint").alias(m) for m in REPORT_MEASURES]
        ).select(F.lit(name).alias("report"), *REPORT_MEASURES)
        rows = t if rows is None else rows.unionByName(t)
    # Five rows: an unpartitioned window over them is trivially small.
    w = Window.orderBy(F.when(F.col("report") == "reporting_facts", 0).otherwise(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches = None
    for m in REPORT_MEASURES:
        eq = F.col(m) == F.first(F.col(m)).over(w)
        matches = eq if matches is None else (matches & eq)
    return rows.withColumn("matches", matches)

