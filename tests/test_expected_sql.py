"""Each query against its DuckDB expected-result SQL, as multisets of rows."""

import pytest

from frames import diff, duck_connect, duck_rows, spark_rows
from kopek.plans import audits, history, jobs, spend
from kopek.plans.expected_sql import EXPECTED_SQL

QUERIES = {
    "load_direct_feed": jobs.load_direct_feed,
    "load_ga_feed": jobs.load_ga_feed,
    "load_crm_feed": jobs.load_crm_feed,
    "fact_table": jobs.fact_table,
    "fact_table_corrected": jobs.fact_table_corrected,
    "reporting_facts": jobs.reporting_facts,
    "campaign_tokens": jobs.campaign_tokens,
    "calendar_parts": jobs.calendar_parts,
    "daily_report": jobs.daily_report,
    "daily_yandex_report": jobs.daily_yandex_report,
    "daily_google_report": jobs.daily_google_report,
    "source_mtd_report": jobs.source_mtd_report,
    "product_day_report": jobs.product_day_report,
    "product_mtd_report": jobs.product_mtd_report,
    "product_comparison": jobs.product_comparison,
    "unclassified_report": jobs.unclassified_report,
    "unclassified_report_corrected": jobs.unclassified_report_corrected,
    "weekly_report": jobs.weekly_report,
    "weekly_report_iso_year": jobs.weekly_report_iso_year,
    "monthly_report": jobs.monthly_report,
    "monthly_cube": jobs.monthly_cube,
    "cpo_change_drivers": jobs.cpo_change_drivers,
    "spend_alerts": spend.spend_alerts,
    "campaign_day_report": jobs.campaign_day_report,
    "campaign_week_report": jobs.campaign_week_report,
    "campaign_comparison": jobs.campaign_comparison,
    "campaign_comparison_corrected": jobs.campaign_comparison_corrected,
    "detail_report": jobs.detail_report,
    "geo_type_report": jobs.geo_type_report,
    "report_totals_check": jobs.report_totals_check,
    "validate_feeds": audits.validate_feeds,
    "feed_repeated_rows": audits.feed_repeated_rows,
    "excluded_campaigns": audits.excluded_campaigns,
    "unmatched_outcomes": audits.unmatched_outcomes,
    "late_rows_by_lag": audits.late_rows_by_lag,
    "daily_report_as_known_at": history.daily_report_as_known_at,
    "product_comparison_backfill": history.product_comparison_backfill,
    "campaign_comparison_backfill": history.campaign_comparison_backfill,
    "late_outcome_forecast": history.late_outcome_forecast,
    "late_revision_impact": history.late_revision_impact,
}


def test_every_query_with_sql_is_covered():
    assert set(EXPECTED_SQL) == set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_expected_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    con = duck_connect(path)
    assert diff(spark_rows(QUERIES[name](spark, path)), duck_rows(con, EXPECTED_SQL[name])) == ""
