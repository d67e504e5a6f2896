import datetime as dt

from pyspark.sql import functions as F

from frames import diff, spark_rows
from kopek.operators.aggregate import join_periods
from kopek.plans import jobs
from kopek.plans.jobs import detail_sums
from kopek.plans import reports as R
from kopek.plans.context import resolve_params
from kopek.sources.tables import read_feeds


def test_reports_add_up_to_the_reporting_rows(spark, small):
    rows = jobs.report_totals_check(spark, small).collect()
    assert len(rows) == 5 and all(r.matches for r in rows)


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(jobs.detail_report(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(jobs.detail_report(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff(one, many) == ""


def _facts(spark, folder):
    feeds = read_feeds(spark, folder)
    params = resolve_params(feeds)
    return jobs.reporting_facts_of(feeds, params), params


def test_one_pass_comparison_equals_full_outer_join(spark, small):
    facts, params = _facts(spark, small)
    a = params.as_of_col
    short = R.product_day(facts, a).frame
    long = R.product_mtd(facts, a).frame
    joined = join_periods(short, long, ("product",), day_keys=("date",))
    assert diff(spark_rows(R.product_comparison(facts, a).frame), spark_rows(joined)) == ""
    short = R.campaign_day(facts, a).frame
    long = R.campaign_week(facts, a).frame
    joined = join_periods(short, long, ("source", "campaign"))
    assert diff(spark_rows(R.campaign_comparison(facts, a).frame), spark_rows(joined)) == ""


def test_reports_from_detail_sums_equal_reports_from_rows(spark, small):
    facts, params = _facts(spark, small)
    sums = detail_sums(facts)
    a = params.as_of_col
    for build in (R.daily, R.weekly, R.monthly):
        assert diff(spark_rows(build(facts).frame), spark_rows(build(sums).frame)) == ""
    for build in (R.source_mtd, R.product_comparison, R.unclassified, R.campaign_comparison):
        assert diff(spark_rows(build(facts, a).frame), spark_rows(build(sums, a).frame)) == ""


def test_default_run_day_is_the_latest_export_day(spark, small):
    assert resolve_params(read_feeds(spark, small)).as_of == dt.date(2021, 1, 14)


def test_report_orders(spark, small):
    daily = [r.date for r in jobs.daily_report(spark, small).collect()]
    assert daily == sorted(daily, reverse=True)
    comp = jobs.campaign_comparison(spark, small).collect()
    keys = [(r.cost_day is None, -(r.cost_day or 0), -(r.cost_period or 0), r.source, r.campaign) for r in comp]
    assert keys == sorted(keys)
    weeks = jobs.weekly_report(spark, small).select("year", "week").collect()
    firsts = spark.createDataFrame(weeks).join(
        jobs.reporting_facts(spark, small).groupBy("year", "week").agg(F.min("date").alias("d")), ["year", "week"]
    )
    order = {(r.year, r.week): r.d for r in firsts.collect()}
    ds = [order[(r.year, r.week)] for r in weeks]
    assert ds == sorted(ds, reverse=True)
