import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from feeds import crm_row, direct_row, ga_row, make_feeds
from kopek.operators.facts import CORRECTED, DEFAULT, build_facts, load_feeds, reporting_rows
from kopek.operators.feeds import load_crm, load_direct, load_ga
from kopek.plans import reports as R

def as_of():
    return F.lit(dt.date(2021, 1, 14))


def floor():
    return F.lit(dt.date(2020, 3, 1))


def facts_of(feeds, rules=DEFAULT):
    return build_facts(load_feeds(feeds, rules), as_of(), rules)


def test_ga_groups_before_cleaning_and_marks_up_each_group(spark):
    same = make_feeds(spark, ga=[ga_row(ga_cost=0.05), ga_row(ga_cost=0.05)])
    assert [r.cost for r in load_ga(same.ga).collect()] == [Decimal("0.13")]
    split = make_feeds(spark, ga=[ga_row(ga_cost=0.05), ga_row(ga_cost=0.05, campaign_name="g1_msk_ad_search_x-flayt")])
    loaded = load_ga(split.ga).collect()
    assert sorted(r.cost for r in loaded) == [Decimal("0.06"), Decimal("0.06")]
    assert {r.campaign for r in loaded} == {"g1_msk_ad_search_x"}
    daily = R.daily(reporting_rows(facts_of(split), floor())).frame.first()
    assert daily.cost == Decimal("0.12")


def test_ga_keeps_only_exact_paid_medium_and_strips_midnight(spark):
    feeds = make_feeds(spark, ga=[
        ga_row(source_medium="Google / CPC"),
        ga_row(source_medium="google / cpc "),
        ga_row(source_medium=None),
        ga_row(date="2021-01-12"),
    ])
    got = load_ga(feeds.ga).collect()
    assert sorted(r.date for r in got) == [dt.date(2021, 1, 12), dt.date(2021, 1, 13)]


def test_direct_cost_is_exact(spark):
    feeds = make_feeds(spark, direct=[direct_row(cost=0.29), direct_row(cost=None, clicks=None, impressions=None, device="MOBILE")])
    got = {r.device: r for r in load_direct(feeds.direct).collect()}
    assert got["desktop"].cost == Decimal("0.290000")
    assert (got["mobile"].cost, got["mobile"].clicks, got["mobile"].impressions) == (Decimal("0"), 0, 0)
    facts = {r.device: r for r in facts_of(feeds).collect()}
    assert facts["desktop"].cost_cents == 29


def test_null_keys_drop_spend_rows_but_fill_outcome_rows(spark):
    feeds = make_feeds(
        spark,
        direct=[direct_row(device=None), direct_row()],
        ga=[ga_row(product=None)],
        crm=[crm_row(device=None, goal=1)],
    )
    facts = facts_of(feeds).collect()
    assert len(facts) == 2
    crm = [r for r in facts if r.goals == 1][0]
    assert crm.device == "0"
    corrected = facts_of(feeds, CORRECTED).collect()
    assert len(corrected) == 4
    assert sorted(r.device for r in corrected) == ["0", "0", "desktop", "desktop"]
    assert sorted(r.product for r in corrected) == ["0", "Кредиты", "Кредиты", "Кредиты"]


def test_crm_drops_its_first_day(spark):
    single = make_feeds(spark, crm=[crm_row(date="2021-01-10"), crm_row(date="2021-01-10", goal=1)], crm_first=False)
    assert load_crm(single.crm).count() == 0
    two = make_feeds(spark, crm=[crm_row(date="2021-01-10"), crm_row(date=None), crm_row(date="2021-01-11")], crm_first=False)
    assert [r.date for r in load_crm(two.crm).collect()] == [dt.date(2021, 1, 11)]


def test_revenue_is_cut_per_row(spark):
    feeds = make_feeds(spark, crm=[crm_row(transaction_revenue=10.90, transactions=1)] * 2)
    daily = R.daily(reporting_rows(facts_of(feeds), floor())).frame.first()
    assert (daily.revenue, daily.transactions) == (20, 2)


def test_excluded_campaigns_are_dropped(spark):
    feeds = make_feeds(spark, direct=[
        direct_row(campaign_name="c_workout"),
        direct_row(campaign_name="Парковка"),
        direct_row(campaign_name="c_STREAM_x"),
        direct_row(campaign_name=None),
        direct_row(campaign_name="kept"),
    ])
    assert [r.campaign for r in facts_of(feeds).collect()] == ["kept"]


def test_run_day_is_dropped_and_later_days_kept_by_default(spark):
    feeds = make_feeds(spark, direct=[direct_row(date=d) for d in ("2021-01-13", "2021-01-14", "2021-01-15")])
    assert sorted(r.date.day for r in facts_of(feeds).collect()) == [13, 15]
    assert sorted(r.date.day for r in facts_of(feeds, CORRECTED).collect()) == [13]


def test_outcomes_keep_their_case_by_default(spark):
    feeds = make_feeds(spark, crm=[crm_row(device="Desktop", campaign_name="C1_x-flayt", goal=1)])
    row = [r for r in facts_of(feeds).collect() if r.goals == 1][0]
    assert (row.device, row.campaign) == ("Desktop", "c1_x-flayt")
    row = [r for r in facts_of(feeds, CORRECTED).collect() if r.goals == 1][0]
    assert (row.device, row.campaign) == ("desktop", "c1_x")


def test_history_floor_and_pandemic_override(spark):
    feeds = make_feeds(spark, direct=[
        direct_row(date="2020-02-29"),
        direct_row(date="2020-03-01", campaign_name="C5_msk_ad_search_KORONAVIRUS", product="Кредиты"),
    ])
    rows = reporting_rows(facts_of(feeds), floor()).collect()
    assert [(r.date, r.product, r.geo) for r in rows] == [(dt.date(2020, 3, 1), "коронавирус", "msk")]


def test_unclassified_and_campaign_reports_split_products(spark):
    feeds = make_feeds(spark, direct=[
        direct_row(product="НД", campaign_name="a"),
        direct_row(product="Аренда", campaign_name="b"),
        direct_row(product="Брендовые", campaign_name="c"),
        direct_row(product="Кредиты", campaign_name="d"),
    ])
    rows = reporting_rows(facts_of(feeds), floor())
    uncl = {r.campaign for r in R.unclassified(rows, as_of()).frame.collect()}
    exact = {r.campaign for r in R.unclassified(rows, as_of(), exact_label=True).frame.collect()}
    comp = {r.campaign for r in R.campaign_comparison(rows, as_of()).frame.collect()}
    fixed = {r.campaign for r in R.campaign_comparison(rows, as_of(), exact_label=True).frame.collect()}
    assert (uncl, exact, comp, fixed) == ({"a", "b"}, {"a"}, {"d"}, {"b", "c", "d"})


def test_seven_day_period_bounds(spark):
    days = ("2021-01-06", "2021-01-07", "2021-01-13", "2021-01-15")
    feeds = make_feeds(spark, direct=[direct_row(date=d, campaign_name=d) for d in days])
    rows = reporting_rows(facts_of(feeds), floor())
    week = {r.campaign for r in R.campaign_week(rows, as_of()).frame.collect()}
    bounded = R.campaign_comparison(rows, as_of(), bounded=True).frame
    assert week == {"2021-01-07", "2021-01-13", "2021-01-15"}
    assert {r.campaign for r in bounded.collect()} == {"2021-01-07", "2021-01-13"}


def test_idle_keys_get_null_day_figures(spark):
    feeds = make_feeds(spark, direct=[direct_row(date="2021-01-05", product="Карты"), direct_row(product="Вклады")])
    rows = reporting_rows(facts_of(feeds), floor())
    got = {r.product: r for r in R.product_comparison(rows, as_of()).frame.collect()}
    assert got["Карты"].date is None and got["Карты"].clicks_day is None and got["Карты"].cpc_day is None
    assert got["Карты"].clicks_period == 1
    assert got["Вклады"].date == dt.date(2021, 1, 13) and got["Вклады"].clicks_day == 1


def test_weeks_split_at_new_year_by_default(spark):
    feeds = make_feeds(spark, direct=[direct_row(date=d) for d in ("2020-12-31", "2021-01-01", "2021-01-04")])
    rows = reporting_rows(facts_of(feeds), floor())
    weeks = [(r.year, r.week) for r in R.weekly(rows).ordered().collect()]
    iso = [(r.year, r.week) for r in R.weekly(rows, iso_year=True).ordered().collect()]
    assert weeks == [(2021, 1), (2021, 53), (2020, 53)]
    assert iso == [(2021, 1), (2020, 53)]


def test_repeated_rows_count_again(spark):
    feeds = make_feeds(spark, direct=[direct_row(clicks=2, cost=1.5)] * 3)
    row = load_direct(feeds.direct).first()
    assert (row.clicks, row.cost) == (6, Decimal("4.500000"))


def test_date_text_that_is_no_date_fails_the_load(spark):
    import pytest

    feeds = make_feeds(spark, direct=[direct_row(date="2021-13-45")])
    with pytest.raises(Exception, match="CANNOT_PARSE_TIMESTAMP"):
        load_direct(feeds.direct).collect()
    unpadded = make_feeds(spark, direct=[direct_row(date="2021-1-5")])
    assert load_direct(unpadded.direct).first().date == dt.date(2021, 1, 5)
