"""The whole daily run: raw feeds to the fact export, ten report files and
the digest table.

Plan of one run:

1. Load and stack the feeds once and write the fact rows as a Parquet table
   under the run folder.  Every later step reads this
   table, so the feeds are scanned once and a lost executor costs at most
   one step.
2. Write the fact export as CSV from that table.
3. Sum the reporting rows at the finest grain (day, campaign, device,
   source, placement, product) once and write the sums.  All ten reports
   are coarser sums of these, because every measure is additive and every
   report filter is on columns of that grain.
4. Sum these once more without campaign, device and placement, for the
   reports that need none of them.
5. Build each report from these sums, write it in display text, and
   build the digest from the same reports.

Outputs live in ``out_dir`` (by default a folder per run day under the
checkpoint folder).  Every output is replaced, so rerunning a day, also
after a run that stopped part-way, leaves exactly that rerun's outputs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kopek.operators.aggregate import REPORT_MEASURES, sum_measures
from kopek.operators.facts import CORRECTED, DEFAULT, Rules, public_facts, reporting_rows
from kopek.plans.context import RunParams, resolve_params
from kopek.plans.jobs import build_digest, detail_sums, digest_reports, facts_of
from kopek.functions.display import display_columns
from kopek.plans import reports as R
from kopek.plans.reports import Report
from kopek.session import checkpoint_root, work_dir
from kopek.sources.csv_feed import allow_charset, read_delivered_feeds, write_report_csv
from kopek.sources.tables import Feeds, read_feeds

DateArg = _dt.date | str | None

# Report files of a run, in the order they are written.
REPORT_FILES = (
    "daily_report",
    "daily_yandex_report",
    "daily_google_report",
    "source_mtd_report",
    "product_comparison",
    "unclassified_report",
    "weekly_report",
    "monthly_report",
    "campaign_comparison",
    "detail_report",
)

# Reports too large to pass through one task are written as several files.
PARTITIONED_FILES = frozenset({"unclassified_report", "campaign_comparison", "detail_report"})

CAMPAIGN_KEYS = ("campaign", "device", "placement")

REPORT_ENCODING = "cp1251"

# Output writes of one run that Spark may run at the same time.
PARALLEL_WRITES = 4


def default_out_dir(spark: SparkSession, params: RunParams, corrected: bool) -> str:
    name = "daily_report_run_corrected" if corrected else "daily_report_run"
    return f"{checkpoint_root(spark)}/kopek/{name}/{params.as_of.isoformat()}"


def _write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    seen = Observation()
    out = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get["rows"])


def day_sums(sums: DataFrame) -> DataFrame:
    """The detail sums per day, source and product: few rows, however many campaigns there are."""
    return sums.groupBy(*(k for k in R.DETAIL_KEYS if k not in CAMPAIGN_KEYS)).agg(*sum_measures())


def run_reports(
    sums: DataFrame, params: RunParams, rules: Rules, repaired: bool, days: DataFrame | None = None
) -> dict[str, Report]:
    """The ten report files' reports, from the detail sums; those without campaigns from ``days``, if given."""
    reports = digest_reports(sums if days is None else days, params, rules, repaired, campaigns=sums)
    reports["detail_report"] = R.detail(sums, rules)
    return reports


def write_report_file(report: Report, path: str) -> int:
    """Writes a report in display text, in report order, without row numbers.

    Small reports go to one file.  Reports that grow with the campaigns are
    sorted by Spark's range partitioning and written by many tasks, one file
    per range.
    """
    if report.name in PARTITIONED_FILES:
        ordered = report.frame.orderBy(*report.order)
        if report.hidden:
            ordered = ordered.drop(*report.hidden)
        shown = ordered.select(*display_columns(ordered, report.cps_style))
        return write_report_csv(shown, path, encoding=REPORT_ENCODING, single_file=False)
    shown = report.display().drop(*report.by)
    return write_report_csv(
        shown, path, encoding=REPORT_ENCODING, order=[F.col("row_no")], single_file=True, drop=("row_no",)
    )


def report_totals(name: str, rows: DataFrame) -> DataFrame:
    """One row: ``output`` and the sums of its measures, of comparisons those of the long period."""
    column = lambda m: F.col(f"{m}_period" if f"{m}_period" in rows.columns else m)
    return rows.agg(
        *(F.coalesce(F.sum(column(m)), F.lit(0)).cast("decimal(20,2)" if m == "cost" else "bigint").alias(m)
          for m in REPORT_MEASURES)
    ).select(F.lit(name).alias("output"), *REPORT_MEASURES)


@dataclass(frozen=True)
class DailyRun:
    """What a run has written: its folder, the rows of each output, the facts and the reports."""

    out_dir: str
    counts: dict[str, int]
    facts: DataFrame
    reports: dict[str, Report]

    def row_counts(self) -> DataFrame:
        """``output, row_count`` of the fact export, ten report files and the digest."""
        return self.facts.sparkSession.createDataFrame(
            [(name, int(n)) for name, n in self.counts.items()], "output string, row_count bigint"
        )

    def totals(self) -> DataFrame:
        """The row counts with the outputs' totals, which the digest lacks."""
        tables = {"fact_table": self.facts} | {name: report.frame for name, report in self.reports.items()}
        sums = reduce(DataFrame.union, (report_totals(name, rows) for name, rows in tables.items()))
        return self.row_counts().join(F.broadcast(sums), "output", "left")


def run_feeds(feeds: Feeds, params: RunParams, out: str, corrected: bool = False) -> DailyRun:
    """Runs the whole daily job over three raw feeds and writes its outputs to ``out``."""
    spark = feeds.direct.sparkSession
    rules = CORRECTED if corrected else DEFAULT
    stage = f"{out}/_stage"
    counts: dict[str, int] = {}

    _write_parquet(facts_of(feeds, params, rules), f"{stage}/facts")
    facts = spark.read.parquet(f"{stage}/facts")
    counts["fact_table"] = write_report_csv(public_facts(facts, rules), f"{out}/fact_table", single_file=False)

    rows = reporting_rows(facts, params.history_from_col)
    _write_parquet(detail_sums(rows), f"{stage}/detail_sums")
    sums = spark.read.parquet(f"{stage}/detail_sums")

    _write_parquet(day_sums(sums), f"{stage}/day_sums")
    days = spark.read.parquet(f"{stage}/day_sums")

    reports = run_reports(sums, params, rules, repaired=corrected, days=days)
    # The report files and the digest are independent small jobs over the
    # detail sums; Spark runs jobs submitted from several threads at once.
    allow_charset(spark, REPORT_ENCODING)
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        pending = {name: pool.submit(write_report_file, reports[name], f"{out}/{name}") for name in REPORT_FILES}
        pending["report_digest"] = pool.submit(_write_parquet, build_digest(reports), f"{out}/report_digest")
        for name, future in pending.items():
            counts[name] = future.result()
    return DailyRun(out, counts, public_facts(facts, rules), reports)


def daily_run(
    spark: SparkSession,
    folder: str,
    as_of: DateArg = None,
    history_from: DateArg = None,
    out_dir: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Runs the whole daily job; returns ``output, row_count`` per written
    output (the fact export, ten report files and the digest)."""
    feeds = read_feeds(spark, folder)
    params = resolve_params(feeds, as_of, history_from)
    return run_feeds(feeds, params, out_dir or default_out_dir(spark, params, corrected), corrected).row_counts()


def daily_run_from_csv(
    spark: SparkSession,
    export_dirs: Mapping[str, str],
    as_of: _dt.date | str,
    history_from: DateArg = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The whole daily run, started from the CSV files that the feeds are delivered in.

    ``export_dirs`` names a folder of files per feed; each file is bound by
    its own header.  The files don't say when they were exported, so the run
    day must be given.  Returns the rows and totals of each output.
    """
    feeds = read_delivered_feeds(spark, export_dirs)
    params = resolve_params(feeds, as_of, history_from)
    return run_feeds(feeds, params, out_dir or work_dir(spark, "daily_run_from_csv")).totals()


def daily_report_run(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None, out_dir: str | None = None
) -> DataFrame:
    """The daily run under the default rules."""
    return daily_run(spark, folder, as_of, history_from, out_dir, corrected=False)


def daily_report_run_corrected(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None, out_dir: str | None = None
) -> DataFrame:
    """The daily run under the corrected rules and report repairs, written
    beside (never over) the default run's outputs."""
    return daily_run(spark, folder, as_of, history_from, out_dir, corrected=True)
