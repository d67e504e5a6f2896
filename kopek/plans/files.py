"""Report files as a reader of the file sees them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.plans import reports as R
from kopek.plans.jobs import open_run, reporting_facts_of
from kopek.session import work_dir
from kopek.sources.csv_feed import read_text_lines, write_report_csv

DateArg = _dt.date | str | None


def daily_report_file_lines(
    spark: SparkSession,
    folder: str,
    as_of: DateArg = None,
    history_from: DateArg = None,
    out_dir: str | None = None,
    encoding: str = "cp1251",
) -> DataFrame:
    """Writes the daily report file in display text and returns its data
    lines as decoded text: ``line_no`` (1 = first line after the header) and
    ``line``.

    The file is one headed, ``;``-separated file in ``encoding``, replacing
    any earlier file at ``out_dir``.
    """
    feeds, params = open_run(spark, folder, as_of, history_from)
    shown = R.daily(reporting_facts_of(feeds, params)).display()
    path = out_dir or f"{work_dir(spark, 'report_files')}/daily_report"
    write_report_csv(shown, path, encoding=encoding, order=[F.col("row_no")], single_file=True, drop=("row_no",))
    return read_text_lines(spark, path, encoding).select("line_no", "line")
