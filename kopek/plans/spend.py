"""What the reported spend calls for: alerts on unusual days, and a better budget."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek.functions.money import cents_to_decimal
from kopek.operators.facts import CORRECTED
from kopek.plans.jobs import DateArg, facts_of, open_run, reporting_facts_of
from kopek.session import work_dir

#: Spaces and no-break spaces at either end of a name.
OUTER_BLANKS = "^[ \u00a0]+|[ \u00a0]+$"


# Alerts ---------------------------------------------------------------------


def daily_costs(rows: DataFrame, last: _dt.date) -> DataFrame:
    """``campaign, date, cost_cents`` for every day from a campaign's first row to ``last``.

    Days without rows cost 0.
    """
    sums = rows.where(F.col("date") <= F.lit(last)).groupBy("campaign", "date").agg(F.sum("cost_cents").alias("cost_cents"))
    following = F.lead("date").over(Window.partitionBy("campaign").orderBy("date"))
    # Each day is followed by the days without rows up to the next one.
    until = F.coalesce(F.date_sub(following, 1), F.lit(last))
    days = sums.withColumn("until", until).withColumn("day", F.explode(F.sequence("date", "until")))
    cost = F.when(F.col("day") == F.col("date"), F.col("cost_cents")).otherwise(0)
    return days.select("campaign", F.col("day").alias("date"), cost.alias("cost_cents"))


def twice_median(values: Column, n: int) -> Column:
    """Twice the median of an array of ``n`` whole numbers, which is whole too."""
    ranked = F.sort_array(values)
    return F.get(ranked, F.lit((n - 1) // 2)) + F.get(ranked, F.lit(n // 2))


def unusual_days(costs: DataFrame, days: int = 28, tolerance: int = 5) -> DataFrame:
    """The days whose cost is far from that of the ``days`` days before.

    ``usual_cost`` is the median of those days and ``usual_spread`` the median
    distance from it.  A day is unusual if it is more than ``tolerance``
    spreads away from a usual cost above 0.
    """
    before = Window.partitionBy("campaign").orderBy("date").rowsBetween(-days, -1)
    past = costs.withColumn("past", F.collect_list("cost_cents").over(before)).where(F.size("past") == days)

    def judged(usual: Column) -> Column:
        distances = F.transform("past", lambda c: F.abs(2 * c - usual))
        return F.struct(usual.alias("usual_2"), twice_median(distances, days).alias("spread_4"))

    # In an array of its own, the median is worked out once and not for every distance.
    usual = F.array(twice_median(F.col("past"), days))
    past = past.select("*", F.inline(F.transform(usual, judged)))
    far = 2 * F.abs(2 * F.col("cost_cents") - F.col("usual_2")) > tolerance * F.col("spread_4")
    exact = lambda c, unit, kind: (F.col(c).cast("decimal(20,0)") * F.lit(Decimal(unit))).cast(kind)
    return past.where((F.col("usual_2") > 0) & far).select(
        "date", "campaign", cents_to_decimal("cost_cents").alias("cost"),
        exact("usual_2", "0.005", "decimal(22,3)").alias("usual_cost"),
        exact("spread_4", "0.0025", "decimal(23,4)").alias("usual_spread"),
    )


def spend_alerts(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """The days on which a campaign's spend broke with its own last four weeks."""
    feeds, params = open_run(spark, folder, as_of, history_from)
    return unusual_days(daily_costs(reporting_facts_of(feeds, params), params.yesterday))


# Budget ---------------------------------------------------------------------


def split_budget(campaigns: DataFrame, least: float = 0.5, most: float = 1.5, probes: int = 32) -> DataFrame:
    """Adds ``cost_planned`` and ``goals_expected`` to campaigns with ``cost`` and ``goals``.

    A campaign that gets ``p`` is taken to bring ``goals * sqrt(p / cost)``.
    The plan brings the most goals that the same total can buy, with every
    campaign between ``least`` and ``most`` times its cost.  Campaigns without
    goals get the least.

    In the best plan all campaigns between their limits gain equally from more
    money, so one number, the level, sets every budget: a campaign gets its
    cost times ``level * (goals / cost)^2``, within the limits.  The total
    grows with the level, in straight lines between the levels at which some
    campaign meets a limit.  Each pass sums the total at a few of those levels
    and keeps the stretch that holds the budget, until it is one line.

    ``campaigns`` is read in every pass and should be a stored table.
    """
    cost = F.col("cost").cast("double")
    pull = F.pow(F.col("goals") / cost, F.lit(2.0))
    planned = lambda level: cost * F.least(F.greatest(pull * F.lit(level), F.lit(least)), F.lit(most))

    turns = campaigns.where("goals > 0").select(F.explode(F.array(least / pull, most / pull)).alias("level"))
    low, high = turns.agg(F.min("level"), F.max("level")).first()
    level = 0.0
    if low is not None:
        sums = lambda levels: campaigns.agg(F.sum(cost), *[F.sum(planned(x)) for x in levels]).first()
        budget, spent_low, spent_high = sums([low, high])
        while spent_high > budget:
            between = turns.where((F.col("level") > low) & (F.col("level") < high))
            found = between.agg(F.percentile_approx("level", [(i + 0.5) / probes for i in range(probes)])).first()[0]
            if not found:
                break
            levels = sorted(set(found))
            spent = [spent_low, *sums(levels)[1:], spent_high]
            levels = [low, *levels, high]
            i = next(i for i, s in enumerate(spent) if s > budget)
            low, high, spent_low, spent_high = levels[i - 1], levels[i], spent[i - 1], spent[i]
        level = high
        if spent_high > budget:
            level = low + (high - low) * (budget - spent_low) / (spent_high - spent_low)
    plan = campaigns.withColumn("cost_planned", planned(level))
    return plan.withColumn("goals_expected", F.col("goals") * F.sqrt(F.col("cost_planned") / cost))


def last_settled_month(as_of: _dt.date, horizon: int) -> tuple[_dt.date, _dt.date]:
    """First and last day of the latest month that ended ``horizon`` days before ``as_of`` or earlier."""
    last = (as_of - _dt.timedelta(days=horizon - 1)).replace(day=1) - _dt.timedelta(days=1)
    return last.replace(day=1), last


def budget_plan(spark: SparkSession, folder: str, as_of: DateArg = None, horizon: int = 45) -> DataFrame:
    """Next month's budget per campaign: the same total, split to bring the most goals.

    It is planned from the latest month whose outcomes, which arrive up to
    ``horizon`` days late, are all in.
    """
    feeds, params = open_run(spark, folder, as_of)
    first, last = last_settled_month(params.as_of, horizon)
    rows = facts_of(feeds, params, CORRECTED).where(F.col("date").between(F.lit(first), F.lit(last)))
    name = F.regexp_replace("campaign", OUTER_BLANKS, "").alias("campaign")
    sums = rows.groupBy(name).agg(F.sum("cost_cents").alias("cents"), F.greatest(F.sum("goals"), F.lit(0)).alias("goals"))
    path = f"{work_dir(spark, 'budget_plan')}/campaigns"
    sums.where("cents > 0").select("campaign", cents_to_decimal("cents").alias("cost"), "goals").write.parquet(path)
    return split_budget(spark.read.parquet(path))
