import pytest
from pyspark.sql import functions as F

from frames import diff, spark_rows
from kopek.plans import jobs, run
from kopek.sources.csv_feed import FEED_ENCODINGS, FEED_HEADERS, read_text_lines, write_report_csv
from kopek.sources.tables import FEED_NAMES, read_feeds


@pytest.fixture(scope="module")
def outputs(spark, small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("run"))
    counts = {r.output: r.row_count for r in run.daily_report_run(spark, small, out_dir=out).collect()}
    return out, counts


def test_run_writes_every_output(outputs):
    out, counts = outputs
    assert list(counts) == ["fact_table", *run.REPORT_FILES, "report_digest"]


def test_run_counts_match_the_queries(spark, small, outputs):
    _, counts = outputs
    for name in ("fact_table", *run.REPORT_FILES, "report_digest"):
        assert counts[name] == getattr(jobs, name)(spark, small).count(), name


def test_digest_from_detail_sums_equals_digest_from_rows(spark, small, outputs):
    out, _ = outputs
    written = spark.read.parquet(f"{out}/report_digest")
    assert diff(spark_rows(written), spark_rows(jobs.report_digest(spark, small))) == ""


def test_rerun_replaces_outputs_with_the_same_content(spark, small, outputs):
    out, counts = outputs
    before = spark_rows(read_text_lines(spark, f"{out}/daily_report").select("line_no", "line"))
    again = {r.output: r.row_count for r in run.daily_report_run(spark, small, out_dir=out).collect()}
    assert again == counts
    assert spark_rows(read_text_lines(spark, f"{out}/daily_report").select("line_no", "line")) == before


def test_corrected_run_uses_corrected_rules(spark, small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corrected"))
    counts = {r.output: r.row_count for r in run.daily_report_run_corrected(spark, small, out_dir=out).collect()}
    assert counts["fact_table"] == jobs.fact_table_corrected(spark, small).count()
    assert counts["weekly_report"] == jobs.weekly_report_iso_year(spark, small).count()
    assert counts["unclassified_report"] == jobs.unclassified_report_corrected(spark, small).count()


def test_corrected_run_writes_beside_the_default_run(spark):
    import datetime as dt

    from kopek.plans.context import RunParams

    params = RunParams(dt.date(2021, 1, 14))
    default = run.default_out_dir(spark, params, corrected=False)
    corrected = run.default_out_dir(spark, params, corrected=True)
    assert default != corrected
    assert not corrected.startswith(default + "/") and not default.startswith(corrected + "/")
    assert default.endswith("/2021-01-14")


def test_run_from_delivered_files_equals_the_run_from_tables(spark, small, outputs, tmp_path):
    _, counts = outputs
    for feed, df in read_feeds(spark, small).by_name().items():
        columns = [F.col(c).alias(header) for header, c in FEED_HEADERS[feed].items()]
        cut = df.agg(F.percentile_approx("exported_at", 0.4)).first()[0]
        for part, order, rows in (("a", columns, F.col("exported_at") <= cut), ("b", columns[::-1], F.col("exported_at") > cut)):
            write_report_csv(df.where(rows).select(*order), f"{tmp_path}/{feed}/{part}", encoding=FEED_ENCODINGS[feed])
    dirs = {feed: f"{tmp_path}/{feed}" for feed in FEED_NAMES}
    rows = run.daily_run_from_csv(spark, dirs, "2021-01-14", out_dir=f"{tmp_path}/out").collect()
    assert {r.output: r.row_count for r in rows} == counts
    daily = jobs.daily_report(spark, small).agg(*(F.sum(m) for m in run.REPORT_MEASURES)).first()
    totals = {r.output: tuple(r)[2:] for r in rows}
    assert totals["daily_report"] == totals["weekly_report"] == totals["detail_report"] == tuple(daily)
    assert totals["report_digest"] == (None,) * 5
    period = jobs.campaign_comparison(spark, small).agg(*(F.sum(f"{m}_period") for m in run.REPORT_MEASURES)).first()
    assert totals["campaign_comparison"] == tuple(period)


def test_campaign_files_are_written_by_many_tasks_in_report_order(spark, small, tmp_path):
    report = run.run_reports(run.detail_sums(jobs.reporting_facts_of(*jobs.open_run(spark, small))),
                             jobs.open_run(spark, small)[1], run.DEFAULT, False)["campaign_comparison"]
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled",)}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        n = run.write_report_file(report, f"{tmp_path}/campaigns")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    lines = read_text_lines(spark, f"{tmp_path}/campaigns").orderBy("file", "line_no").collect()
    assert len({r.file for r in lines}) > 1 and len(lines) == n
    expected = [(r.source, r.campaign) for r in report.ordered().collect()]
    assert [tuple(r.line.split(";")[:2]) for r in lines] == expected


def test_reports_without_campaigns_are_the_same_from_sums_per_day(spark, small):
    feeds, params = jobs.open_run(spark, small)
    sums = run.detail_sums(jobs.reporting_facts_of(feeds, params)).persist()
    days = run.day_sums(sums)
    assert not {"campaign", "device", "placement"} & set(days.columns)
    one, two = (run.run_reports(sums, params, run.DEFAULT, False, days=d) for d in (None, days))
    for name in ("weekly_report", "source_mtd_report", "product_comparison"):
        assert sorted(map(str, one[name].frame.collect())) == sorted(map(str, two[name].frame.collect()))
    sums.unpersist()
