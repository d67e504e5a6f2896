"""What each daily run changes in the detail report, for copies kept elsewhere.

A run sees the rows exported by its day.  It can only change the days that its
new exports touch, the run day before it, which is now shown, and its own,
which is not.  Those days are rebuilt and compared with the stored copy of the
report, the differences are written, and the copy takes over the new days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.operators.aggregate import REPORT_MEASURES
from kopek.operators.facts import FACT_KEYS, build_facts, load_feeds, reporting_rows
from kopek.operators.feeds import crm_first_day, dated_since
from kopek.operators.snapshots import RUN_DAY, exported_by, row_date
from kopek.plans import reports as R
from kopek.plans.context import resolve_params
from kopek.plans.jobs import DateArg
from kopek.session import work_dir
from kopek.sources.tables import Feeds, read_feeds
from kopek.streaming.live import replace_days

REPORT_SCHEMA = (
    "campaign string, device string, source string, placement string, product string, "
    "clicks bigint, cost decimal(20,2), goals bigint, transactions bigint, revenue bigint"
)
ONE_DAY = _dt.timedelta(days=1)


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows to insert, delete or update to turn one state of the report into the other.

    ``change`` says which; the measures are the new ones, null in a delete.
    """
    sums = F.struct(*REPORT_MEASURES)
    sides = before.select(*FACT_KEYS, sums.alias("old"), F.lit(None).cast(after.select(sums.alias("s")).schema["s"].dataType).alias("new"))
    sides = sides.unionByName(after.select(*FACT_KEYS, sums.alias("new")), allowMissingColumns=True)
    both = sides.groupBy(*FACT_KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(change.alias("change"), *FACT_KEYS, "new.*")


class PublishedReport:
    """The detail report of the latest run, and the changes of every run before it.

    ``out_dir`` holds the copy of the report by date (``report``), the changes
    by run day (``changes``) and a mark for every finished run (``runs``).
    A run writes its changes whole before it touches the copy.  If it stops in
    between, the next call does not compare again but only brings the copy up
    to date, so no change is lost or written twice.
    """

    def __init__(self, spark: SparkSession, out_dir: str, history_from: _dt.date):
        self.spark = spark
        self.out_dir = out_dir
        self.history_from = history_from

    def path(self, table: str, run_day: _dt.date | None = None) -> str:
        return f"{self.out_dir}/{table}" + (f"/{RUN_DAY}={run_day.isoformat()}" if run_day else "")

    def written(self, table: str, run_day: _dt.date) -> bool:
        """Whether ``table`` holds all that the run wrote to it."""
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(table, run_day)}/_SUCCESS")
        return mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(mark)

    def report(self) -> DataFrame:
        return self.spark.read.schema(f"{REPORT_SCHEMA}, date date").parquet(self.path("report"))

    def changes(self) -> DataFrame:
        schema = f"change string, date date, {REPORT_SCHEMA}, {RUN_DAY} date"
        return self.spark.read.schema(schema).parquet(self.path("changes")).select(RUN_DAY, "change", *FACT_KEYS, *REPORT_MEASURES)

    def touched_days(self, feeds: Feeds, run_day: _dt.date) -> set[_dt.date] | None:
        """The days that the run can change; None for all.

        All days may change when an earlier first day of the outcome feed
        arrives, as the rows of the first day are left out.
        """
        start = F.lit(run_day).cast("timestamp_ntz")
        first = exported_by(feeds.crm, run_day).agg(
            F.min("date").alias("now"), F.min(F.when(F.col("exported_at") < start, F.col("date"))).alias("before")
        ).first()
        if first["now"] != first["before"]:
            return None
        # Bounds on the export time itself reach the Parquet scan.
        new = feeds.map(lambda name, df: exported_by(df, run_day).where(F.col("exported_at") >= start).select(row_date(name).alias("day")))
        # One row per calendar day.
        days = new.direct.unionByName(new.ga).unionByName(new.crm).distinct().collect()
        return {r["day"] for r in days if r["day"] and r["day"] >= self.history_from} | {run_day - ONE_DAY, run_day}

    def rebuilt(self, feeds: Feeds, run_day: _dt.date, days: set[_dt.date] | None) -> DataFrame:
        """The report as the run of ``run_day`` sees it, on ``days`` or on all."""
        seen = feeds.map(lambda _name, df: exported_by(df, run_day))
        first = crm_first_day(seen.crm)
        if days is not None:
            # The bound on the date text skips most of the history in the scan.
            seen = seen.map(lambda name, df: dated_since(df, min(days)).where(row_date(name).isin(days)))
        facts = build_facts(load_feeds(seen, crm_first=first), F.lit(run_day))
        return R.detail(reporting_rows(facts, F.lit(self.history_from))).frame.select(*FACT_KEYS, *REPORT_MEASURES)

    def start(self, feeds: Feeds, run_day: _dt.date) -> None:
        """Stores the whole report of ``run_day``, from which the changes lead on."""
        if not self.written("runs", run_day):
            self.rebuilt(feeds, run_day, None).hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(self.path("report"))
            self.finish(run_day)

    def run(self, feeds: Feeds, run_day: _dt.date) -> None:
        """Writes what the run of ``run_day`` changes; the run of the day before must be finished."""
        if self.written("runs", run_day):
            return
        if not self.written("runs", run_day - ONE_DAY):
            raise ValueError(f"the run of {run_day - ONE_DAY} is not finished")
        days = self.touched_days(feeds, run_day)
        # Written once, as it is compared and then stored.
        staged = f"{work_dir(self.spark, 'published_report')}/days"
        self.rebuilt(feeds, run_day, days).write.parquet(staged)
        after, before = self.spark.read.parquet(staged), self.report()
        if days is not None:
            before = before.where(F.col("date").isin(days))
        if not self.written("changes", run_day):
            report_changes(before, after).write.mode("overwrite").parquet(self.path("changes", run_day))
        present = {r["date"] for r in after.select("date").distinct().collect()}
        if days is None:
            days = present | {r["date"] for r in before.select("date").distinct().collect()}
        replace_days(after, self.path("report"), days)
        self.finish(run_day)

    def finish(self, run_day: _dt.date) -> None:
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(self.path("runs", run_day))


def publish_changes(
    spark: SparkSession, folder: str, out_dir: str, first_run: _dt.date, last_run: _dt.date, history_from: DateArg = None
) -> PublishedReport:
    """Runs every day from ``first_run`` to ``last_run`` that is not finished yet.

    The first run stores the report, and each later one writes its changes.
    Called again with the same ``out_dir``, it goes on where it stopped.
    """
    feeds = read_feeds(spark, folder)
    published = PublishedReport(spark, out_dir, resolve_params(feeds, last_run, history_from).history_from)
    published.start(feeds, first_run)
    for n in range(1, (last_run - first_run).days + 1):
        published.run(feeds, first_run + n * ONE_DAY)
    return published


def detail_report_changes(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """What each run of the month, up to ``as_of``, changed in the detail report.

    Applied in the order of ``run_day`` to the report of the month's first
    day, the changes give the report of ``as_of``.  On the first day of a
    month they lead from the day before.
    """
    last = resolve_params(read_feeds(spark, folder), as_of).as_of
    out_dir = work_dir(spark, "detail_report_changes")
    published = publish_changes(spark, folder, out_dir, min(last.replace(day=1), last - ONE_DAY), last, history_from)
    return published.changes()
