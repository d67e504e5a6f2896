"""Text predicates and campaign-name parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ci(c: Column | str, term: str) -> Column:
    """True when the text contains ``term`` in any case; null stays null.

    Both sides are Unicode lower-cased, which also folds Cyrillic.
    """
    return F.lower(_col(c)).contains(term.lower())


def contains_any_ci(c: Column | str, terms: Iterable[str]) -> Column:
    cond = None
    for term in terms:
        t = contains_ci(c, term)
        cond = t if cond is None else (cond | t)
    if cond is None:
        return F.lit(False)
    return cond


def first_term(c: Column | str, terms: Iterable[str]) -> Column:
    """The first of ``terms`` that the text contains in any case, else null."""
    expr = None
    for term in reversed(list(terms)):
        hit = contains_ci(c, term)
        expr = F.when(hit, F.lit(term)) if expr is None else F.when(hit, F.lit(term)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")


def strip_text(c: Column | str, text: str) -> Column:
    """Removes every occurrence of ``text``."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def campaign_tokens(c: Column | str, sep: str = "_") -> dict[str, Column]:
    """Geo, type and subtype: zero-based tokens 1, 3 and 4 of the name.

    A token is null when the name has too few tokens; empty tokens stay empty
    strings.
    """
    parts = F.split(_col(c), sep, -1)
    return {
        "geo": F.get(parts, 1),
        "campaign_type": F.get(parts, 3),
        "campaign_subtype": F.get(parts, 4),
    }
