"""The physical plans stay inside the JVM and read only what they need."""

from kopek.plans import history, jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_or_pair_joins(spark, small):
    for job in (jobs.fact_table, jobs.daily_report, jobs.campaign_comparison, jobs.report_digest,
                history.product_comparison_backfill, history.late_revision_impact):
        text = plan_text(job(spark, small))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in text, (job.__name__, node)


def test_scans_read_only_needed_columns(spark, small):
    text = plan_text(jobs.daily_report(spark, small))
    assert "ad_group_id" not in text
    assert "ga_impressions" not in text


def test_export_cutoff_reaches_the_scan(spark, small):
    text = plan_text(history.daily_report_as_known_at(spark, small))
    assert "PushedFilters: [IsNotNull(exported_at), LessThan(exported_at" in text


def test_comparisons_need_no_join(spark, small):
    text = plan_text(jobs.product_comparison(spark, small))
    assert "Join" not in text


def test_period_reports_read_only_their_days(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    for job, first in ((jobs.campaign_comparison, "2021-01-07"), (jobs.unclassified_report, "2021-01-13"),
                       (jobs.product_mtd_report, "2021-01-01")):
        text = plan_text(job(spark, small))
        assert text.count(f"GreaterThanOrEqual(date,{first})") == 3, job.__name__
