"""Display text of report values, as the report files and the digest show it.

Numbers print with ``,`` between thousands.  Rounding works on the exact
value: the double KPIs hold at most two decimals, so they are taken back to an
exact ``decimal(38,2)`` first, and ``format_number`` on a decimal rounds half
to even.

* ``clicks``, ``goals``, ``transactions``, ``revenue``, ``cpo``, ``vps``:
  rounded to an integer, halves to even.
* ``cost``, ``cr``, ``cpc``: exactly two decimals.
* ``cps``: rounded half to even (``round`` style) or rounded down (``floor``
  style), to an integer.
* dates as ``yyyy-MM-dd``; everything else as plain text.  Null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROUND = "round"
FLOOR = "floor"

WHOLE_COLUMNS = frozenset({"clicks", "goals", "transactions", "revenue", "cpo", "vps"})
TWO_PLACE_COLUMNS = frozenset({"cost", "cr", "cpc"})
SUFFIXES = ("_day", "_period")


def base_name(name: str) -> str:
    """Column name without its comparison-side suffix."""
    for suffix in SUFFIXES:
        if name.endswith(suffix):
            return name[: -len(suffix)]
    return name


def _exact(c: Column) -> Column:
    return c.cast("decimal(38,2)")


def display_value(c: Column, name: str, dtype: T.DataType, cps_style: str) -> Column:
    """Display text of one report column."""
    base = base_name(name)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if base in WHOLE_COLUMNS:
        return F.format_number(_exact(c), 0)
    if base in TWO_PLACE_COLUMNS:
        return F.format_number(_exact(c), 2)
    if base == "cps":
        if cps_style == FLOOR:
            return F.format_number(F.floor(_exact(c)), 0)
        if cps_style == ROUND:
            return F.format_number(_exact(c), 0)
        raise ValueError(f"unknown cps style {cps_style!r}")
    return c.cast("string")


def display_columns(report: DataFrame, cps_style: str, keep: tuple[str, ...] = ()) -> list[Column]:
    """Every column of ``report`` as display text, in order.

    Columns named in ``keep`` pass through unchanged.
    """
    out = []
    for field in report.schema.fields:
        if field.name in keep:
            out.append(F.col(field.name))
        else:
            out.append(display_value(F.col(field.name), field.name, field.dataType, cps_style).alias(field.name))
    return out
