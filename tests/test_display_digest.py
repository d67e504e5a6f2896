"""Display text and digest against a plain-Python formatting of the reports."""

import datetime as dt
from decimal import ROUND_FLOOR, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frames import diff, spark_rows
from kopek.functions.kpi import kpi_columns
from kopek.plans import jobs

WHOLE = {"clicks", "goals", "transactions", "revenue", "cpo", "vps"}
TWO = {"cost", "cr", "cpc"}


def show(name, value, style):
    """Display text of one value, computed with Python decimals."""
    if value is None:
        return None
    base = name.removesuffix("_day").removesuffix("_period")
    if isinstance(value, dt.date):
        return value.isoformat()
    if base not in WHOLE | TWO | {"cps"}:
        return str(value)
    exact = Decimal(repr(value)) if isinstance(value, float) else Decimal(value)
    if base in WHOLE:
        return format(exact, ",.0f")
    if base in TWO:
        return format(exact, ",.2f")
    if base == "cps":
        if style == "floor":
            exact = exact.to_integral_value(ROUND_FLOOR)
    return format(exact, ",.0f")


def test_daily_display_matches_python_formatting(spark, small):
    report = jobs.daily_report(spark, small)
    expected = [
        (i, *[show(c, r[c], "round") for c in report.columns]) for i, r in enumerate(report.collect(), start=1)
    ]
    got = jobs.daily_report_display(spark, small)
    assert got.columns == ["row_no", *report.columns]
    assert diff(spark_rows(got), (got.columns, expected)) == ""


SECTIONS = [
    ("daily_report", 14, "round"),
    ("daily_yandex_report", 14, "round"),
    ("daily_google_report", 14, "floor"),
    ("weekly_report", None, "round"),
    ("monthly_report", None, "round"),
    ("source_mtd_report", None, "floor"),
    ("product_comparison", 20, "floor"),
    ("unclassified_report", 25, "floor"),
    ("campaign_comparison", 50, "floor"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_digest_matches_the_reports_formatted_in_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = []
    for no, (name, limit, style) in enumerate(SECTIONS, start=1):
        report = getattr(jobs, name)(spark, path)
        rows = report.collect()[:limit] if limit else report.collect()
        for row_no, r in enumerate(rows, start=1):
            for c in report.columns:
                expected.append((no, name, row_no, c, show(c, r[c], style)))
    got = jobs.report_digest(spark, path)
    assert diff(spark_rows(got), (got.columns, expected)) == ""


def _cut(num: int, den: int) -> int:
    q = abs(num) // abs(den)
    return q if (num >= 0) == (den > 0) else -q


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(
    st.integers(-10**9, 10**11), st.integers(0, 10**6), st.integers(0, 10**5),
    st.integers(0, 10**5), st.integers(-10**7, 10**9)), min_size=1, max_size=20))
def test_kpis_equal_integer_arithmetic(spark, rows):
    df = spark.createDataFrame(rows, "cost_cents bigint, clicks bigint, goals bigint, transactions bigint, revenue bigint")
    got = df.withColumns(kpi_columns()).collect()
    for (c, k, g, t, r), row in zip(rows, got):
        cpc = c * 10**6 if k == 0 else _cut(c * 10**8, k * 10**8 + 1) / 100
        cr = 0.0 if k == 0 else _cut(g * 10000, k) / 100
        cpo = _cut(c, 100) if g == 0 else _cut(c, 100 * g)
        cps = _cut(c, 100) / 100 if t == 0 else _cut(c, t) / 100
        vps = 0.0 if r == 0 else _cut(c * 1000, r) / 100
        assert (row.cpc, row.cr, row.cpo, row.cps, row.vps) == (cpc, cr, cpo, cps, vps)
