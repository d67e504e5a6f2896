"""Report building blocks: sums per key, KPIs, ordering, period comparison.

A report is ``filter -> groupBy(keys) -> sum -> KPIs -> order``.  Spark plans
each as a partial aggregate before the shuffle and a final one after it, so a
hot key (one campaign may hold a large share of all rows) is collapsed on the
map side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopek.functions.kpi import KPI_COLUMNS, kpi_columns
from kopek.functions.money import cents_to_decimal

SUMMED = ("clicks", "cost_cents", "goals", "transactions", "revenue")
REPORT_MEASURES = ("clicks", "cost", "goals", "transactions", "revenue")
REPORT_FIGURES = (*REPORT_MEASURES, *KPI_COLUMNS)
# Figures of the short period that a comparison shows beside the long one.
DAY_FIGURES = ("clicks", "cost", "goals", "cpc", "cr", "cpo", "cps")


def sum_measures(cond: Column | None = None) -> list[Column]:
    """Sums of the five report measures, optionally only over rows where
    ``cond`` holds (null when no row of the group qualifies)."""
    out = []
    for m in SUMMED:
        c = F.col(m) if cond is None else F.when(cond, F.col(m))
        out.append(F.sum(c).alias(m))
    return out


def with_kpis(sums: DataFrame, corrected: bool = False, coarse_vps: bool = False) -> DataFrame:
    """Adds the KPIs, computed from the sums, and the exact decimal cost."""
    return sums.withColumns(kpi_columns(corrected=corrected, coarse_vps=coarse_vps)).withColumn(
        "cost", cents_to_decimal("cost_cents")
    )


def summarize(
    facts: DataFrame,
    keys: Sequence[str],
    where: Column | None = None,
    *,
    by: Sequence[str] = (),
    corrected: bool = False,
    coarse_vps: bool = False,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Sums and KPIs per ``by + keys``; columns: keys, measures, KPIs."""
    rows = facts if where is None else facts.filter(where)
    sums = rows.groupBy(*by, *keys).agg(*sum_measures(), *extra_aggs)
    report = with_kpis(sums, corrected, coarse_vps)
    extra = [c for c in sums.columns if c not in (*by, *keys, *SUMMED)]
    return report.select(*by, *keys, *REPORT_FIGURES, *extra)


def compare_periods(
    facts: DataFrame,
    keys: Sequence[str],
    day: Column,
    period: Column,
    *,
    day_keys: Sequence[str] = (),
    by: Sequence[str] = (),
    corrected: bool = False,
) -> DataFrame:
    """Short period beside long period per key, in one aggregation.

    Equivalent to a full outer join of the two period reports on ``keys``,
    but needs a single shuffle and no join: each row is tagged with the
    periods it falls in, and each side sums only its own rows.  A key absent
    from a side gets nulls on that side, not zeros.  ``day_keys`` (such as
    ``date``) are group keys of the short side only; they must be constant
    over that side within a key.
    """
    rows = facts.filter(day | period).withColumns({"_in_day": day, "_in_period": period})
    aggs = []
    for m in SUMMED:
        aggs.append(F.sum(F.when(F.col("_in_day"), F.col(m))).alias(f"{m}_day"))
        aggs.append(F.sum(F.when(F.col("_in_period"), F.col(m))).alias(f"{m}_period"))
    for k in day_keys:
        aggs.append(F.max(F.when(F.col("_in_day"), F.col(k))).alias(k))
    sums = rows.groupBy(*by, *keys).agg(*aggs)
    figures = {}
    for side in ("day", "period"):
        names = {m: f"{m}_{side}" for m in SUMMED}
        kpis = kpi_columns(
            names["cost_cents"], names["clicks"], names["goals"], names["transactions"], names["revenue"],
            corrected=corrected,
        )
        figures.update({f"{k}_{side}": v for k, v in kpis.items()})
        figures[f"cost_{side}"] = cents_to_decimal(names["cost_cents"])
    sums = sums.withColumns(figures)
    day_cols = [f"{f}_day" for f in DAY_FIGURES]
    period_cols = [f"{f}_period" for f in REPORT_FIGURES]
    return sums.select(*by, *keys, *day_keys, *day_cols, *period_cols)


def join_periods(short: DataFrame, long: DataFrame, keys: Sequence[str], day_keys: Sequence[str] = ()) -> DataFrame:
    """Full outer join of two period reports on ``keys``.

    The general form of :func:`compare_periods` for two reports built
    independently: shared figure columns get ``_day`` (short) and
    ``_period`` (long) suffixes, and the short side's transactions, revenue
    and ``vps`` are left out.
    """
    s = short.select(*keys, *day_keys, *[F.col(f).alias(f"{f}_day") for f in DAY_FIGURES])
    lg = long.select(*keys, *[F.col(f).alias(f"{f}_period") for f in REPORT_FIGURES])
    joined = s.join(lg, list(keys), "full_outer")
    return joined.select(
        *keys, *day_keys, *[f"{f}_day" for f in DAY_FIGURES], *[f"{f}_period" for f in REPORT_FIGURES]
    )


def ordered(df: DataFrame, *order: Column) -> DataFrame:
    """A total order for a report: Spark range-partitions and sorts it."""
    return df.orderBy(*order)
