"""The five advertising KPIs, computed exactly from summed measures.

Inputs are whole numbers: cost ``C`` in cents, clicks ``K``, goals ``G``,
transactions ``T`` and revenue ``R`` in whole units.  Every KPI is an integer
division that cuts toward zero, scaled to its number of places; only the final
scaling turns it into a double.  KPIs are always recomputed from sums (a ratio
of sums), never averaged.

Definitions (default rules):

* ``cpc`` cost per click: ``C / (K + 0.00000001)`` cut to 2 places.
* ``cr`` conversion rate in percent: ``100 G / K`` cut to 2 places, 0 if K = 0.
* ``cpo`` cost per goal: ``C / G`` cut to an integer; the cut cost if G = 0.
* ``cps`` cost per sale: ``C / T`` cut to 2 places; the cost cut to an integer,
  divided by 100, if T = 0.
* ``vps`` cost per 1,000 of revenue: ``1000 C / R`` cut to 2 places, 0 if R = 0.
  The coarse variant cuts to 1 place.

Corrected rules change two of them: ``cpc`` is ``C / K`` cut to 2 places and
null without clicks, and ``cps`` falls back to the cost itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KPI_COLUMNS = ("cpc", "cr", "cpo", "cps", "vps")

WIDE = "decimal(38,0)"


def _idiv(num: Column, den: Column) -> Column:
    """Integer division cutting toward zero (SQL ``div``), as ``bigint``."""
    return F.call_function("div", num, den)


def _wide(c: Column) -> Column:
    return c.cast(WIDE)


def _places(n: Column, places: int) -> Column:
    return n.cast("double") / F.lit(float(10**places))


def kpi_cpc(cents: Column, clicks: Column, corrected: bool = False) -> Column:
    if corrected:
        return F.when(clicks == 0, F.lit(None).cast("double")).otherwise(
            _places(_idiv(cents, clicks), 2)
        )
    # cost / (clicks + 1e-8) in hundredths is C * 1e8 div (K * 1e8 + 1).
    # Without clicks that is C * 1e8 exactly; it is kept as a wide decimal so a
    # large cost cannot overflow a bigint.
    scaled = _wide(cents) * F.lit(100000000)
    no_clicks = (_wide(cents) * F.lit(1000000)).cast("double")
    return F.when(clicks == 0, no_clicks).otherwise(
        _places(_idiv(scaled, _wide(clicks) * F.lit(100000000) + F.lit(1)), 2)
    )


def kpi_cr(goals: Column, clicks: Column) -> Column:
    return F.when(clicks == 0, F.lit(0.0)).otherwise(
        _places(_idiv(_wide(goals) * F.lit(10000), clicks), 2)
    )


def kpi_cpo(cents: Column, goals: Column) -> Column:
    return F.when(goals == 0, _idiv(cents, F.lit(100))).otherwise(
        _idiv(cents, _wide(goals) * F.lit(100))
    )


def kpi_cps(cents: Column, transactions: Column, corrected: bool = False) -> Column:
    if corrected:
        fallback = _places(cents, 2)
    else:
        fallback = _places(_idiv(cents, F.lit(100)), 2)
    return F.when(transactions == 0, fallback).otherwise(
        _places(_idiv(cents, transactions), 2)
    )


def kpi_vps(cents: Column, revenue: Column, coarse: bool = False) -> Column:
    if coarse:
        value = _places(_idiv(_wide(cents) * F.lit(100), revenue), 1)
    else:
        value = _places(_idiv(_wide(cents) * F.lit(1000), revenue), 2)
    return F.when(revenue == 0, F.lit(0.0)).otherwise(value)


def kpi_columns(
    cents: str = "cost_cents",
    clicks: str = "clicks",
    goals: str = "goals",
    transactions: str = "transactions",
    revenue: str = "revenue",
    *,
    corrected: bool = False,
    coarse_vps: bool = False,
) -> dict[str, Column]:
    """The five KPI columns from the named measure columns."""
    c, k, g, t, r = (F.col(x) for x in (cents, clicks, goals, transactions, revenue))
    return {
        "cpc": kpi_cpc(c, k, corrected),
        "cr": kpi_cr(g, k),
        "cpo": kpi_cpo(c, g),
        "cps": kpi_cps(c, t, corrected),
        "vps": kpi_vps(c, r, coarse_vps),
    }
