"""Exact money arithmetic.

Amounts arrive as doubles.  Each one is taken to six decimals as a decimal,
summed exactly, and cut toward zero to cents or whole units.  Inside the
library cost travels as whole cents in a ``bigint`` column, so sums are plain
integer additions inside generated code and never depend on partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_AMOUNT = "decimal(18,6)"
CENTS_DECIMAL = "decimal(20,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_amount(c: Column | str) -> Column:
    """A double amount as ``decimal(18,6)``; NaN and null become null."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double")).cast(EXACT_AMOUNT)


def cut_to_cents(c: Column | str) -> Column:
    """A decimal amount cut toward zero to whole cents, as ``bigint``."""
    return (_col(c) * F.lit(100)).cast("bigint")


def cut_to_units(c: Column | str) -> Column:
    """A decimal amount cut toward zero to a whole number, as ``bigint``."""
    return _col(c).cast("bigint")


def apply_markup(c: Column | str, factor: Decimal) -> Column:
    """Multiplies an exact amount by ``factor`` and cuts it to cents."""
    return cut_to_cents(_col(c) * F.lit(factor))


def cents_to_decimal(c: Column | str) -> Column:
    """Whole cents as an exact ``decimal(20,2)`` amount."""
    return (_col(c).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(CENTS_DECIMAL)


def decimal_to_cents(c: Column | str) -> Column:
    """An exact two-place amount back to whole cents."""
    return (_col(c) * F.lit(100)).cast("bigint")
