"""Reports as earlier runs saw them, and how late rows revise them.

Every job here computes many run days in a single Spark job: raw rows are
fanned out to the run days they can affect and every step groups by
``run_day`` as an extra key, instead of looping over run days on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.functions.money import cents_to_decimal
from kopek.operators.aggregate import sum_measures
from kopek.operators.facts import DEFAULT, LoadedFeeds, build_facts, load_feeds, reporting_rows
from kopek.operators.feeds import load_crm, load_direct, load_ga
from kopek.operators.snapshots import (
    RUN_DAY,
    crm_first_day_by_run_day,
    expand_feeds,
    export_day,
    exported_by,
    row_date,
    run_day_range,
    with_first_days,
)
from kopek.plans import reports as R
from kopek.plans.context import resolve_params
from kopek.plans.jobs import reporting_facts_of
from kopek.session import work_dir
from kopek.sources.tables import CRM, Feeds, read_feeds

DateArg = _dt.date | str | None
BY_RUN = (RUN_DAY,)


def _date(value: DateArg) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def previous_month_start(day: _dt.date) -> _dt.date:
    """First day of the month before ``day``'s month."""
    first = day.replace(day=1)
    return (first - _dt.timedelta(days=1)).replace(day=1)


def daily_report_as_known_at(
    spark: SparkSession,
    folder: str,
    run_day: DateArg = None,
    history_from: DateArg = None,
) -> DataFrame:
    """The daily report as the run on ``run_day`` saw it.

    Only rows exported by the end of ``run_day`` count, for every step
    including the outcome feed's first day.  By default ``run_day`` is the
    first day of the month before the latest export, a month-close audit
    point.
    """
    feeds = read_feeds(spark, folder)
    day = _date(run_day)
    if day is None:
        day = previous_month_start(resolve_params(feeds).as_of)
    seen = feeds.map(lambda _name, df: exported_by(df, day))
    params = resolve_params(seen, day, history_from)
    return R.daily(reporting_facts_of(seen, params)).ordered()


def run_day_facts(
    feeds: Feeds,
    run_days: DataFrame,
    first: _dt.date,
    last: _dt.date,
    last_run_for_date,
    history_from: _dt.date,
    first_run_for_date=None,
) -> DataFrame:
    """Reporting rows of every run day in ``[first, last]``, keyed by
    ``run_day``; each run sees only what was exported by its day."""
    expanded = expand_feeds(feeds, first, last, last_run_for_date, first_run_for_date)
    expanded = with_first_days(feeds, expanded, run_days)
    loaded = LoadedFeeds(
        load_direct(expanded.direct, by=BY_RUN),
        load_ga(expanded.ga, by=BY_RUN),
        load_crm(expanded.crm, first_day=F.col("first_day"), by=BY_RUN),
    )
    facts = build_facts(loaded, F.col(RUN_DAY), DEFAULT, by=BY_RUN)
    return reporting_rows(facts, F.lit(history_from))


def _backfill_range(feeds: Feeds, first_run: DateArg, last_run: DateArg, history_from: DateArg):
    params = resolve_params(feeds, last_run, history_from)
    last = params.as_of
    first = _date(first_run) or last.replace(day=1)
    return first, last, params


def product_comparison_backfill(
    spark: SparkSession,
    folder: str,
    first_run: DateArg = None,
    last_run: DateArg = None,
    history_from: DateArg = None,
) -> DataFrame:
    """The product comparison of every run day in a range, each from the
    rows exported by that day.  By default the range runs from the first of
    the latest export's month to the latest export day."""
    feeds = read_feeds(spark, folder)
    first, last, params = _backfill_range(feeds, first_run, last_run, history_from)
    # A row dated d is in month-to-date periods up to the day after the end
    # of its month.
    facts = run_day_facts(
        feeds, run_day_range(spark, first, last), first, last,
        lambda d: F.date_add(F.last_day(d), 1), params.history_from,
    )
    return R.product_comparison(facts, F.col(RUN_DAY), by=BY_RUN).ordered()


def campaign_comparison_backfill(
    spark: SparkSession,
    folder: str,
    first_run: DateArg = None,
    last_run: DateArg = None,
    history_from: DateArg = None,
) -> DataFrame:
    """The campaign comparison of every run day in a range, each from the
    rows exported by that day."""
    feeds = read_feeds(spark, folder)
    first, last, params = _backfill_range(feeds, first_run, last_run, history_from)
    # A row dated d is in the trailing seven days of runs up to d + 7.
    facts = run_day_facts(
        feeds, run_day_range(spark, first, last), first, last,
        lambda d: F.date_add(d, 7), params.history_from,
    )
    return R.campaign_comparison(facts, F.col(RUN_DAY), by=BY_RUN).ordered()


LAG = "lag_days"


def lagged_sums(feeds: Feeds, run_day: _dt.date, history_from: _dt.date) -> DataFrame:
    """Reporting sums per date and, for outcomes, days from the date to the export."""
    lag = F.datediff(export_day(), row_date(CRM))
    spend = F.lit(None).cast("int")
    feeds = feeds.map(lambda name, df: df.withColumn(LAG, lag if name == CRM else spend))
    facts = build_facts(load_feeds(feeds, by=(LAG,)), F.lit(run_day), by=(LAG,))
    return reporting_rows(facts, F.lit(history_from)).groupBy("date", LAG).agg(*sum_measures())


def late_outcome_forecast(
    spark: SparkSession,
    folder: str,
    run_day: DateArg = None,
    history_from: DateArg = None,
    horizon: int = 45,
) -> DataFrame:
    """What the goals and sales of recent days will come to once all are in.

    Outcomes arrive up to ``horizon`` days late.  Older days, which are
    complete, show which share of their goals had arrived after how many
    days; each recent day's goals are divided by the share for its age.
    ``run_day`` is that of :func:`daily_report_as_known_at`, and only rows
    exported by then count.  Where nothing can be divided, the result is null.
    """
    feeds = read_feeds(spark, folder)
    day = _date(run_day) or previous_month_start(resolve_params(feeds).as_of)
    seen = feeds.map(lambda _name, df: exported_by(df, day))
    # A row per date and lag, read for the days and for the shares.
    path = f"{work_dir(spark, 'late_outcome_forecast')}/sums"
    lagged_sums(seen, day, resolve_params(seen, day, history_from).history_from).write.parquet(path)
    sums = spark.read.parquet(path)

    recent = F.lit(day - _dt.timedelta(days=horizon))
    days = (
        sums.where((F.col("date") >= recent) & (F.col("date") < F.lit(day))).groupBy("date").agg(*sum_measures())
        .select("date", F.datediff(F.lit(day), "date").alias("age_days"), cents_to_decimal("cost_cents").alias("cost"),
                "goals", "transactions")
    )
    # One row per lag, which is a number of days.
    by_lag = sums.where((F.col("date") < recent) & F.col(LAG).isNotNull()).groupBy(LAG).agg(*sum_measures())
    curve = by_lag.agg(F.collect_list(F.struct(LAG, "goals", "transactions"))).scalar()

    def share(measure: str) -> Column:
        """The part of ``measure`` that had arrived at the day's age."""
        total = lambda rows: F.aggregate(rows, F.lit(0).cast("long"), lambda n, row: n + row[measure])
        return F.try_divide(total(F.filter("curve", lambda row: row[LAG] <= F.col("age_days"))), total(F.col("curve")))

    days = days.withColumn("curve", curve).withColumns({f"{m}_share": share(m) for m in ("goals", "transactions")})
    final = days.withColumns({f"{m}_final": F.try_divide(m, f"{m}_share") for m in ("goals", "transactions")})
    cost = F.col("cost").cast("double")
    return final.select(
        "date", "age_days", "cost", "goals", "transactions", "goals_share", "transactions_share", "goals_final",
        "transactions_final", F.try_divide(cost, "goals_final").alias("cpo_final"),
        F.try_divide(cost, "transactions_final").alias("cps_final"),
    )


REVISED = ("cost", "goals", "transactions", "revenue")


def late_revision_impact(
    spark: SparkSession,
    folder: str,
    as_of: DateArg = None,
    history_from: DateArg = None,
) -> DataFrame:
    """Each day's totals in the first report that showed it beside the
    current report.

    The first report of day ``d`` is the run of ``d + 1``; it saw the rows
    dated ``d`` exported before ``d + 2``.  The current report is the run of
    ``as_of`` over all rows.  Both come from one pass over the feeds: each
    raw row is copied to at most two run days (its date plus one, if it was
    exported by then, and ``as_of``) and every step groups by run day.
    Days run from ``history_from`` to ``as_of`` minus two.
    """
    feeds = read_feeds(spark, folder)
    params = resolve_params(feeds, as_of, history_from)
    first_run = params.history_from + _dt.timedelta(days=1)
    last_run = params.as_of - _dt.timedelta(days=1)
    final = F.lit(params.as_of)

    def expand(name: str, df: DataFrame) -> DataFrame:
        first = F.date_add(row_date(name), 1)
        seen = (export_day() <= first) & (first >= F.lit(first_run)) & (first <= F.lit(last_run))
        days = F.when(seen, F.array(first, final)).otherwise(F.array(final))
        return df.withColumn(RUN_DAY, F.explode(days))

    # The current run sees every row, so its outcome first day is the
    # smallest date of the whole feed.
    first_days = crm_first_day_by_run_day(feeds.crm, run_day_range(spark, first_run, last_run)).unionByName(
        feeds.crm.agg(F.min("date").alias("first_day")).select(final.alias(RUN_DAY), "first_day")
    )
    expanded = feeds.map(expand)
    crm = expanded.crm.join(F.broadcast(first_days), RUN_DAY)
    loaded = LoadedFeeds(
        load_direct(expanded.direct, by=BY_RUN),
        load_ga(expanded.ga, by=BY_RUN),
        load_crm(crm, first_day=F.col("first_day"), by=BY_RUN),
    )
    facts = reporting_rows(build_facts(loaded, F.col(RUN_DAY), DEFAULT, by=BY_RUN), F.lit(params.history_from))
    last_day = F.lit(params.as_of - _dt.timedelta(days=2))
    sums = R.daily(facts.filter(F.col("date") <= last_day), by=BY_RUN).frame
    is_first = F.col(RUN_DAY) == F.date_add(F.col("date"), 1)
    is_final = F.col(RUN_DAY) == final
    aggs = []
    for m in REVISED:
        aggs.append(F.sum(F.when(is_first, F.col(m))).alias(f"{m}_first"))
        aggs.append(F.sum(F.when(is_final, F.col(m))).alias(f"{m}_final"))
    per_day = sums.groupBy("date").agg(*aggs).filter(F.col("cost_final").isNotNull())
    cols = ["date"]
    for m in REVISED:
        t = "decimal(20,2)" if m == "cost" else "bigint"
        cols += [
            F.coalesce(F.col(f"{m}_first"), F.lit(0)).cast(t).alias(f"{m}_first"),
            F.col(f"{m}_final").cast(t).alias(f"{m}_final"),
        ]
    return per_day.select(*cols).orderBy("date")
