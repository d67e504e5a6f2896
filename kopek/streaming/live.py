"""Fact table and reports kept current as exports stream in.

Each micro-batch of exports is landed (see :mod:`kopek.streaming.exports`),
then only the days it touches are rebuilt from all rows received so far:

* the touched days are the row dates in the batch, plus the outcome feed's
  old and new first day when a batch moves that day earlier;
* the raw rows of those days are read only from the batches whose exports
  cover them (found in the per-export accounting), then loaded and stacked
  with the batch rules, and
* each stored table (facts, daily report, detail report) replaces exactly
  those date partitions.  A touched day left without rows is replaced by an
  empty partition.

Rebuilding a day is a pure function of the rows received so far, so
replaying a batch after a stop, or applying an export twice, gives the same
tables.  The cost of a batch grows with the days it touches, not with the
history kept.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kopek import labels
from kopek.operators.aggregate import REPORT_FIGURES
from kopek.operators.facts import DEFAULT, build_facts, load_feeds, public_facts, reporting_rows
from kopek.plans import reports as R
from kopek.sources.tables import CRM, FEED_NAMES, FEED_SCHEMAS, Feeds
from kopek.streaming.exports import (
    BATCH,
    DAY,
    batches_holding,
    export_stream,
    land_batch,
    read_accounting,
    read_raw_days,
    run_to_end,
)

FACTS = "facts"
DAILY = "daily_report"
DETAIL = "detail_report"
OUTPUTS = (FACTS, DAILY, DETAIL)
RUN_DAYS = "_run_days"


def crm_first_days(spark: SparkSession, raw_dir: str, batch_id: int) -> tuple[str | None, str | None]:
    """The outcome feed's first day before and after ``batch_id``, from the
    per-export accounting (one row per export)."""
    acc = read_accounting(spark, raw_dir).filter((F.col(BATCH) <= batch_id) & (F.col("feed") == CRM))
    row = acc.agg(
        F.min(F.when(F.col(BATCH) < batch_id, F.col("earliest_text"))).alias("before"),
        F.min("earliest_text").alias("after"),
    ).first()
    return row["before"], row["after"]


def _as_day(text: str | None) -> _dt.date | None:
    if text is None:
        return None
    try:
        y, m, d = (int(p) for p in text.split("-"))
        return _dt.date(y, m, d)
    except ValueError:
        return None


def raw_feeds_for_days(spark: SparkSession, raw_dir: str, days: Iterable[_dt.date], batch_id: int) -> Feeds:
    """The rows received so far whose date is one of ``days``."""
    batches = batches_holding(spark, raw_dir, days, batch_id)

    def one(feed: str) -> DataFrame:
        return read_raw_days(spark, raw_dir, feed, days, batches[feed]).drop(DAY, BATCH)

    return Feeds(*(one(f) for f in FEED_NAMES))


def replace_days(df: DataFrame, path: str, days: Iterable[_dt.date]) -> None:
    """Replaces the ``date`` partitions of ``days`` in the table at ``path``
    with the rows of ``df``; a day without rows becomes an empty partition."""
    written = Observation()
    found = F.array_join(F.collect_set(F.col("date").cast("string")), ",")
    (
        # Rebalance lets adaptive execution size the files of each day:
        # small days share a task, a large day is split over several.
        df.observe(written, found.alias("days")).hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
    present = written.get["days"].split(",")
    empty = df.drop("date").limit(0)
    for day in sorted(set(days)):
        if day.isoformat() not in present:
            empty.write.mode("overwrite").parquet(f"{path}/date={day.isoformat()}")


class LiveTables:
    """Keeps the fact table and the daily and detail reports current.

    ``out_dir`` holds the raw tables, the stored outputs and the stream
    checkpoint.  ``as_of`` is the run day whose rules the stored tables
    follow (the run day itself is dropped from the facts).
    """

    def __init__(self, spark: SparkSession, out_dir: str, as_of: _dt.date, history_from: _dt.date,
                 outputs: Iterable[str] = OUTPUTS):
        self.spark = spark
        self.out_dir = out_dir
        self.raw_dir = f"{out_dir}/raw"
        self.as_of = as_of
        self.history_from = history_from
        self.outputs = tuple(outputs)

    def path(self, output: str) -> str:
        return f"{self.out_dir}/{output}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        days = land_batch(batch, batch_id, self.raw_dir)
        before, after = crm_first_days(self.spark, self.raw_dir, batch_id)
        if before != after:
            days |= {d for d in (_as_day(before), _as_day(after)) if d is not None}
        if days:
            self.rebuild(days, batch_id, after)

    def rebuild(self, days: set[_dt.date], batch_id: int, crm_first: str | None) -> None:
        feeds = raw_feeds_for_days(self.spark, self.raw_dir, days, batch_id)
        first = F.lit(crm_first).cast("string")
        facts = build_facts(load_feeds(feeds, DEFAULT, crm_first=first), F.lit(self.as_of), DEFAULT)
        # One output is written straight from the raw rows and computes only what it needs.
        if len(self.outputs) > 1:
            facts = facts.persist()
        try:
            if FACTS in self.outputs:
                replace_days(public_facts(facts), self.path(FACTS), days)
            rows = reporting_rows(facts, F.lit(self.history_from))
            report_days = {d for d in days if d >= self.history_from}
            if DAILY in self.outputs and report_days:
                replace_days(R.daily(rows).frame, self.path(DAILY), report_days)
            if DETAIL in self.outputs and report_days:
                replace_days(R.detail(rows).frame, self.path(DETAIL), report_days)
        finally:
            if len(self.outputs) > 1:
                facts.unpersist()

    def run_days(self) -> set[_dt.date]:
        """The run days whose rules some stored day may still follow."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(RUN_DAYS))
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return set()
        return {r["day"] for r in self.read(RUN_DAYS).collect()}

    def set_run_days(self, days: set[_dt.date]) -> None:
        rows = self.spark.createDataFrame([(d,) for d in sorted(days)], "day date")
        rows.coalesce(1).write.mode("overwrite").parquet(self.path(RUN_DAYS))

    def run(self, export_dirs: Mapping[str, str], max_files_per_trigger: int = 100) -> None:
        """Applies every export available now, then stops; resumes from the
        checkpoint on the next call.

        The run day is left out of the facts.  When it has moved since an
        earlier call, the old and the new one are rebuilt, also if no export
        touches them.
        """
        days = self.run_days() | {self.as_of}
        self.set_run_days(days)
        stream = export_stream(self.spark, export_dirs, max_files_per_trigger)
        run_to_end(stream, self.process, f"{self.out_dir}/_checkpoint")
        if len(days) > 1:
            batch_id = read_accounting(self.spark, self.raw_dir).agg(F.max(BATCH)).first()[0]
            self.rebuild(days, batch_id, crm_first_days(self.spark, self.raw_dir, batch_id)[1])
            self.set_run_days({self.as_of})

    def read(self, output: str) -> DataFrame:
        return self.spark.read.parquet(self.path(output))


FACT_COLUMNS = (
    "date", "year", "month", "day", "week", "weekday", "campaign", "device", "source", "placement", "product",
    "impressions", "clicks", "cost", "goals", "transactions", "revenue", "cpc", "cr", "cpo", "cps", "vps",
)
DAILY_COLUMNS = ("date", "weekday", "clicks", "cost", "goals", "transactions", "revenue", "cpc", "cr", "cpo", "cps", "vps")


def stored_facts(live: LiveTables) -> DataFrame:
    return live.read(FACTS).select(*FACT_COLUMNS)


def stored_daily(live: LiveTables) -> DataFrame:
    return live.read(DAILY).select(*DAILY_COLUMNS).orderBy(F.col("date").desc())


def stored_detail(live: LiveTables) -> DataFrame:
    return live.read(DETAIL).select(*R.DETAIL_KEYS, *REPORT_FIGURES).orderBy(*R.detail_order())


def latest_export_day_in(spark: SparkSession, export_dirs: Mapping[str, str]) -> _dt.date:
    """The day of the latest export available in the export folders."""
    latest = None
    for feed in FEED_NAMES:
        exports = spark.read.schema(FEED_SCHEMAS[feed]).option("recursiveFileLookup", "true").parquet(export_dirs[feed])
        m = exports.agg(F.max("exported_at")).first()[0]
        if m is not None and (latest is None or m > latest):
            latest = m
    if latest is None:
        raise ValueError("no exports to apply")
    return latest.date()


def keep_current(
    spark: SparkSession,
    export_dirs: Mapping[str, str],
    out_dir: str,
    outputs: Iterable[str] = OUTPUTS,
    as_of: _dt.date | None = None,
    history_from: _dt.date = labels.DEFAULT_HISTORY_FROM,
    max_files_per_trigger: int = 100,
) -> LiveTables:
    """Applies every available export to the stored tables in ``out_dir``.

    Without ``as_of`` the stored tables follow the run day of the latest
    available export.  Calling it again with the same ``out_dir`` resumes
    after the last applied batch.
    """
    if as_of is None:
        as_of = latest_export_day_in(spark, export_dirs)
    live = LiveTables(spark, out_dir, as_of, history_from, outputs)
    live.run(export_dirs, max_files_per_trigger)
    return live
