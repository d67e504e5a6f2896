import datetime as dt
import random

import pytest

from kopek.plans import spend


def test_a_campaign_that_stops_or_runs_away_is_an_alert(spark):
    # Made-up costs in cents: steady for 40 days, one day doubled, then nothing.
    day = lambda n: dt.date(2020, 5, 1) + dt.timedelta(days=n)
    rows = [("a", day(n), 1000 + n % 3) for n in range(40)] + [("a", day(35), 1000), ("b", day(39), 5)]
    df = spark.createDataFrame(rows, "campaign string, date date, cost_cents long")
    got = spend.unusual_days(spend.daily_costs(df, day(41))).collect()
    assert {(r.campaign, r.date) for r in got} == {("a", day(35)), ("a", day(40)), ("a", day(41))}
    assert {r.date: str(r.cost) for r in got}[day(40)] == "0.00"


def best_split(campaigns):
    """The level found by halving an interval, in plain Python."""
    plan = lambda x: [c * min(max(x * (g / c) ** 2, 0.5), 1.5) for c, g in campaigns]
    low, high = 0.0, max([1.5 * (c / g) ** 2 for c, g in campaigns if g] or [0.0])
    budget = sum(c for c, _ in campaigns)
    if sum(plan(high)) <= budget:
        return plan(high)
    for _ in range(300):
        middle = (low + high) / 2
        low, high = (low, middle) if sum(plan(middle)) > budget else (middle, high)
    return plan(low)


@pytest.mark.parametrize("goalless", [0.0, 0.3, 0.9, 1.0])
def test_the_budget_brings_the_most_goals(spark, goalless):
    rng = random.Random(7)
    campaigns = [(rng.randint(100, 10**7) / 100, 0 if rng.random() < goalless else rng.randint(1, 500)) for _ in range(300)]
    campaigns += [(10.0, 4), (20.0, 8)] if goalless < 1 else []
    df = spark.createDataFrame([(str(i), *c) for i, c in enumerate(campaigns)], "campaign string, cost double, goals long")
    got = {int(r.campaign): r for r in spend.split_budget(df, probes=4).collect()}
    for i, (p, (c, g)) in enumerate(zip(best_split(campaigns), campaigns)):
        assert got[i].cost_planned == pytest.approx(p, rel=1e-9)
        assert got[i].goals_expected == pytest.approx(g * (p / c) ** 0.5, rel=1e-9)


def test_no_campaigns_need_no_budget(spark):
    df = spark.createDataFrame([], "campaign string, cost double, goals long")
    assert spend.split_budget(df).collect() == []


def test_plan_of_the_last_month_with_all_outcomes(spark, small):
    assert spend.last_settled_month(dt.date(2021, 1, 14), 45) == (dt.date(2020, 11, 1), dt.date(2020, 11, 30))
    assert spend.last_settled_month(dt.date(2021, 1, 13), 45) == (dt.date(2020, 10, 1), dt.date(2020, 10, 31))
    rows = spend.budget_plan(spark, small).collect()
    assert len({r.campaign for r in rows}) == len(rows) > 0
    total = float(sum(r.cost for r in rows))
    assert sum(r.cost_planned for r in rows) <= total * (1 + 1e-9)
    assert sum(r.goals_expected for r in rows) >= sum(r.goals for r in rows)
