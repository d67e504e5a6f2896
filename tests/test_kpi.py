from decimal import Decimal

import pytest

from kopek.functions.kpi import kpi_columns

# cost, clicks, goals, transactions, revenue -> cpc, cr, cpo, cps, vps, coarse vps
CASES = [
    ("100.00", 10, 3, 2, 700, 9.99, 30.00, 33, 50.00, 142.85, 142.8),
    ("1234.56", 7, 2, 5, 9000, 176.36, 28.57, 617, 246.91, 137.17, 137.1),
    ("250.75", 0, 0, 0, 0, 25075000000.00, 0.00, 250, 2.50, 0.00, 0.0),
    ("0.00", 0, 1, 1, 500, 0.00, 0.00, 0, 0.00, 0.00, 0.0),
    ("-10.05", 4, 2, 2, 100, -2.51, 50.00, -5, -5.02, -100.50, -100.5),
]


@pytest.fixture(scope="module")
def measures(spark):
    rows = [(int(Decimal(c) * 100), k, g, t, r) for c, k, g, t, r, *_ in CASES]
    return spark.createDataFrame(rows, "cost_cents bigint, clicks bigint, goals bigint, transactions bigint, revenue bigint")


def test_default_kpis(measures):
    got = measures.withColumns(kpi_columns()).collect()
    for row, case in zip(got, CASES):
        assert (row.cpc, row.cr, row.cpo, row.cps, row.vps) == pytest.approx(case[5:10], abs=1e-9), case


def test_coarse_cost_per_revenue(measures):
    got = measures.withColumns(kpi_columns(coarse_vps=True)).collect()
    assert [r.vps for r in got] == pytest.approx([c[10] for c in CASES], abs=1e-9)


def test_corrected_kpis(measures):
    got = measures.withColumns(kpi_columns(corrected=True)).collect()
    assert [r.cpc for r in got] == [10.0, 176.36, None, None, -2.51]
    assert [r.cps for r in got] == pytest.approx([50.0, 246.91, 250.75, 0.0, -5.02])
    # The other KPIs keep the default rules.
    assert [r.cpo for r in got] == [c[7] for c in CASES]


def test_kpis_are_exact_for_large_costs(spark):
    # 920 million roubles without clicks overflows a bigint in cpc's scaling.
    df = spark.createDataFrame([(92_000_000_000, 0, 0, 0, 3)], "cost_cents bigint, clicks bigint, goals bigint, transactions bigint, revenue bigint")
    row = df.withColumns(kpi_columns()).first()
    assert row.cpc == 92_000_000_000 * 1_000_000
    assert row.vps == pytest.approx(92_000_000_000 * 1000 // 3 / 100)
