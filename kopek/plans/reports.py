"""The report catalogue.

Every report reads the reporting rows (or any coarser table with the same
keys and summed measures, such as the detail sums) and is one aggregation.
A :class:`Report` keeps the unordered frame and its order separately, so the
digest can number the first rows of each report without sorting twice.

``as_of`` is a date column: a literal for one run, or a per-row run day when
many runs are computed together (``by=("run_day",)``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopek import labels
from kopek.functions.dates import iso_week_year, yesterday
from kopek.functions.display import FLOOR, ROUND, display_columns
from kopek.functions.money import cents_to_decimal
from kopek.functions.text import contains_ci
from kopek.operators.aggregate import REPORT_FIGURES, compare_periods, sum_measures, summarize
from kopek.operators.facts import DEFAULT, Rules
from kopek.operators.filters import is_month_to_date, is_previous_day, is_trailing_days


@dataclass(frozen=True)
class Report:
    """An unordered report frame with its order and display style."""

    name: str
    frame: DataFrame
    order: tuple[Column, ...]
    cps_style: str
    hidden: tuple[str, ...] = field(default=())
    by: tuple[str, ...] = field(default=())

    def ordered(self) -> DataFrame:
        """The report sorted in its own order (``by`` keys first)."""
        out = self.frame.orderBy(*[F.col(b) for b in self.by], *self.order)
        return out.drop(*self.hidden) if self.hidden else out

    def numbered(self, limit: int | None = None) -> DataFrame:
        """The report with ``row_no`` (1 = first in order), optionally only
        the first ``limit`` rows of each ``by`` group.

        Numbering needs each ``by`` group in one task, so it is meant for a
        limit or for reports bounded by their keys (days, weeks, months,
        sources, products).  With a limit Spark keeps only the top rows of
        each partition before the shuffle.
        """
        w = Window.partitionBy(*self.by).orderBy(*self.order)
        out = self.frame.withColumn("row_no", F.row_number().over(w).cast("bigint"))
        if limit is not None:
            out = out.filter(F.col("row_no") <= limit)
        return out.drop(*self.hidden) if self.hidden else out

    def display(self, limit: int | None = None) -> DataFrame:
        """Numbered rows in display text."""
        numbered = self.numbered(limit)
        first = [*self.by, "row_no"]
        numbered = numbered.select(*first, *[c for c in numbered.columns if c not in first])
        return numbered.select(*display_columns(numbered, self.cps_style, keep=tuple(first)))


def _kw(rules: Rules, by: Sequence[str]) -> dict:
    return {"by": tuple(by), "corrected": rules.corrected}


def daily(facts: DataFrame, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Totals per day, latest first."""
    frame = summarize(facts, ("date", "weekday"), **_kw(rules, by))
    return Report("daily_report", frame, (F.col("date").desc(),), ROUND, by=tuple(by))


def daily_yandex(facts: DataFrame, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Daily totals of Yandex rows, with the coarse cost-per-revenue figure."""
    frame = summarize(
        facts, ("date", "weekday"), contains_ci("source", labels.YANDEX_SOURCE), coarse_vps=True, **_kw(rules, by)
    )
    return Report("daily_yandex_report", frame, (F.col("date").desc(),), ROUND, by=tuple(by))


def daily_google(facts: DataFrame, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Daily totals of Google rows."""
    frame = summarize(facts, ("date", "weekday"), contains_ci("source", labels.GOOGLE_SOURCE), **_kw(rules, by))
    return Report("daily_google_report", frame, (F.col("date").desc(),), FLOOR, by=tuple(by))


def source_mtd(facts: DataFrame, as_of: Column, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Month to date per source; no upper date bound."""
    frame = summarize(facts, ("source",), is_month_to_date(as_of), **_kw(rules, by))
    return Report("source_mtd_report", frame, (F.col("source").desc(),), FLOOR, by=tuple(by))


def product_day(facts: DataFrame, as_of: Column, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Yesterday per product."""
    frame = summarize(facts, ("date", "product"), is_previous_day(as_of), **_kw(rules, by))
    return Report("product_day_report", frame, (F.col("date").desc(), F.col("product")), FLOOR, by=tuple(by))


def source_product_day(facts: DataFrame, as_of: Column, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Yesterday per source and product."""
    frame = summarize(facts, ("source", "product"), is_previous_day(as_of), **_kw(rules, by))
    return Report("source_product_daily", frame, (F.col("source"), F.col("product")), FLOOR, by=tuple(by))


def product_mtd(facts: DataFrame, as_of: Column, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Month to date per product, highest cost first."""
    frame = summarize(facts, ("product",), is_month_to_date(as_of), **_kw(rules, by))
    return Report("product_mtd_report", frame, (F.col("cost").desc(), F.col("product")), FLOOR, by=tuple(by))


def product_comparison(facts: DataFrame, as_of: Column, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Per product, yesterday beside month to date; idle products have null
    day figures."""
    frame = compare_periods(
        facts,
        ("product",),
        is_previous_day(as_of),
        is_month_to_date(as_of),
        day_keys=("date",),
        **_kw(rules, by),
    )
    return Report("product_comparison", frame, (F.col("product").asc(),), FLOOR, by=tuple(by))


def _unclassified_filter(exact_label: bool) -> Column:
    if exact_label:
        return F.col("product") == labels.UNCLASSIFIED_PRODUCT
    return contains_ci("product", labels.UNCLASSIFIED_PRODUCT) & ~contains_ci("product", labels.BRANDED_PRODUCT)


def unclassified(
    facts: DataFrame, as_of: Column, rules: Rules = DEFAULT, by: Sequence[str] = (), exact_label: bool = False
) -> Report:
    """Yesterday's unclassified campaigns per source and campaign.

    By default a product counts when it contains the unclassified label in
    any case and is not branded (so ``Аренда`` counts); ``exact_label``
    takes only the label itself.
    """
    where = (is_previous_day(as_of)) & _unclassified_filter(exact_label)
    frame = summarize(facts, ("source", "campaign"), where, **_kw(rules, by))
    return Report(
        "unclassified_report",
        frame,
        (F.col("cost").desc(), F.col("source"), F.col("campaign")),
        FLOOR,
        by=tuple(by),
    )


def weekly(facts: DataFrame, rules: Rules = DEFAULT, by: Sequence[str] = (), iso_year: bool = False) -> Report:
    """Totals per year and ISO week.

    By default the year is the calendar year, so a week spanning New Year
    is split in two rows, ordered by each row's earliest date.  With
    ``iso_year`` the year is the ISO week-numbering year.
    """
    if iso_year:
        rows = facts.withColumn("year", iso_week_year("date"))
        frame = summarize(rows, ("year", "week"), **_kw(rules, by))
        order = (F.col("year").desc(), F.col("week").desc())
        return Report("weekly_report", frame, order, ROUND, by=tuple(by))
    frame = summarize(facts, ("year", "week"), extra_aggs=(F.min("date").alias("first_date"),), **_kw(rules, by))
    return Report("weekly_report", frame, (F.col("first_date").desc(),), ROUND, hidden=("first_date",), by=tuple(by))


def monthly(facts: DataFrame, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Totals per calendar month, latest first."""
    frame = summarize(facts, ("year", "month"), **_kw(rules, by))
    return Report("monthly_report", frame, (F.col("year").desc(), F.col("month").desc()), ROUND, by=tuple(by))


CUBE_DIMENSIONS = ("source", "placement", "product", "device")


def monthly_cube(facts: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Monthly totals for every combination of the cube's dimensions.

    A dimension that is null stands for all its values.  The rows are summed
    per campaign first, and only these sums are copied to the 16 groupings.
    There a campaign is one row, so counting rows counts campaigns.
    """
    month = ("year", "month", "campaign")
    per_campaign = facts.groupBy(*month, *CUBE_DIMENSIONS).agg(*sum_measures())
    subsets = [s for n in range(len(CUBE_DIMENSIONS) + 1) for s in combinations(CUBE_DIMENSIONS, n)]
    groupings = [[F.col(c) for c in (*month, *subset)] for subset in subsets]
    sums = per_campaign.groupingSets(groupings, *month, *CUBE_DIMENSIONS).agg(*sum_measures())
    keys = ("year", "month", *CUBE_DIMENSIONS)
    return summarize(sums, keys, corrected=rules.corrected, extra_aggs=(F.count("*").alias("campaigns"),)).select(
        *keys, "campaigns", *REPORT_FIGURES
    )


DRIVER_KEYS = ("source", "product", "campaign")


def cpo_change_drivers(sums: DataFrame) -> DataFrame:
    """How far each campaign moved the cost per goal from one month to the next.

    ``sums`` has the summed measures per ``year``, ``month`` and driver keys.
    A campaign's effect is what it cost beyond the earlier month's cost per
    goal, per goal of all, in the later month less the same in the earlier
    one.  The effects of a month add up to the whole change.  Months without
    goals are compared with no other.
    """
    number = F.col("year") * 12 + F.col("month") - 1
    pair = lambda at, side: F.struct(at.alias("later"), F.lit(side).alias("side"))
    # Each month is the later one of a pair and the earlier one of the next.
    sides = sums.withColumn("pair", F.explode(F.array(pair(number, "now"), pair(number + 1, "before")))).select("*", "pair.*")
    measures = ("cost_cents", "goals")
    sum_of = lambda m, side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(m))), F.lit(0))
    both = lambda prefix: [sum_of(m, side).alias(f"{prefix}{m}_{side}") for m in measures for side in ("before", "now")]
    per_month = sides.groupBy("later").agg(*both("all_")).where("all_goals_before > 0 and all_goals_now > 0")
    # One row per calendar month.
    rows = sides.groupBy("later", *DRIVER_KEYS).agg(*both("")).join(F.broadcast(per_month), "later")
    usual = F.col("all_cost_cents_before").cast("double") / F.col("all_goals_before")
    beyond = lambda side: (F.col(f"cost_cents_{side}") - usual * F.col(f"goals_{side}")) / F.col(f"all_goals_{side}")
    return rows.select(
        F.floor(F.col("later") / 12).cast("int").alias("year"), (F.col("later") % 12 + 1).cast("int").alias("month"), *DRIVER_KEYS,
        cents_to_decimal("cost_cents_before").alias("cost_before"), cents_to_decimal("cost_cents_now").alias("cost"),
        F.col("goals_before"), F.col("goals_now").alias("goals"), ((beyond("now") - beyond("before")) / 100).alias("effect"),
    )


def geo_type(facts: DataFrame, as_of: Column, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Month to date per campaign geo and campaign type, as read from the
    campaign names, highest cost first.  Names too short to carry a token
    fall under a null geo or type."""
    frame = summarize(facts, ("geo", "campaign_type"), is_month_to_date(as_of), **_kw(rules, by))
    order = (F.col("cost").desc(), F.col("geo").asc_nulls_last(), F.col("campaign_type").asc_nulls_last())
    return Report("geo_type_report", frame, order, FLOOR, by=tuple(by))


def _classified(exact_label: bool) -> Column:
    if exact_label:
        return F.col("product") != labels.UNCLASSIFIED_PRODUCT
    return ~contains_ci("product", labels.UNCLASSIFIED_PRODUCT)


def _campaign_order() -> tuple[Column, ...]:
    return (F.col("cost").desc(), F.col("source"), F.col("campaign"))


def campaign_day(facts: DataFrame, as_of: Column, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Yesterday per source and campaign, classified products only."""
    where = (is_previous_day(as_of)) & _classified(False)
    frame = summarize(facts, ("source", "campaign"), where, **_kw(rules, by))
    return Report("campaign_day_report", frame, _campaign_order(), FLOOR, by=tuple(by))


def campaign_week(facts: DataFrame, as_of: Column, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """The last seven days per source and campaign, classified products only;
    no upper date bound."""
    where = (is_trailing_days(as_of)) & _classified(False)
    frame = summarize(facts, ("source", "campaign"), where, **_kw(rules, by))
    return Report("campaign_week_report", frame, _campaign_order(), FLOOR, by=tuple(by))


def campaign_comparison(
    facts: DataFrame,
    as_of: Column,
    rules: Rules = DEFAULT,
    by: Sequence[str] = (),
    exact_label: bool = False,
    bounded: bool = False,
) -> Report:
    """Per source and campaign, yesterday beside the last seven days.

    ``exact_label`` leaves out only the exact unclassified label;
    ``bounded`` ends the seven-day period at yesterday.
    """
    keep = _classified(exact_label)
    period = is_trailing_days(as_of)
    if bounded:
        period = period & (F.col("date") <= yesterday(as_of))
    frame = compare_periods(
        facts, ("source", "campaign"), (is_previous_day(as_of)) & keep, period & keep, **_kw(rules, by)
    )
    order = (
        F.col("cost_day").desc_nulls_last(),
        F.col("cost_period").desc_nulls_last(),
        F.col("source"),
        F.col("campaign"),
    )
    return Report("campaign_comparison", frame, order, FLOOR, by=tuple(by))


DETAIL_KEYS = ("date", "year", "month", "week", "day", "weekday", "campaign", "device", "source", "placement", "product")


def detail(facts: DataFrame, rules: Rules = DEFAULT, by: Sequence[str] = ()) -> Report:
    """Finest grain: spend and outcomes of one day and key on one row.

    Latest day first.  The other keys break ties, so the range
    partitioning of the sort can split a day that holds many rows.
    """
    frame = summarize(facts, DETAIL_KEYS, **_kw(rules, by))
    return Report("detail_report", frame, detail_order(), ROUND, by=tuple(by))


def detail_order() -> tuple[Column, ...]:
    return (F.col("date").desc(), *[F.col(k) for k in ("campaign", "device", "source", "placement", "product")])
