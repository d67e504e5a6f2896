import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from frames import diff, spark_rows
from kopek.plans import jobs
from kopek.sources.tables import DIRECT, FEED_NAMES, FEED_SCHEMAS, read_table
from kopek.streaming.exports import export_stream, land_exports
from kopek.streaming.live import keep_current, latest_export_day_in, stored_daily, stored_detail, stored_facts

CUTS = (dt.datetime(2020, 7, 1), dt.datetime(2020, 11, 1))


def add_export_files(spark, folder, export_root, part, stamp):
    """Adds one delivery per feed holding the exports of one period, modified
    at ``stamp`` so the stream meets the periods in order."""
    bounds = [dt.datetime(2000, 1, 1), *CUTS, dt.datetime(2100, 1, 1)]
    lo, hi = bounds[part], bounds[part + 1]
    dirs = {}
    for feed in FEED_NAMES:
        df = read_table(spark, folder, feed).filter((F.col("exported_at") >= lo) & (F.col("exported_at") < hi))
        tmp = f"{export_root}/_tmp/{feed}/{part}"
        df.coalesce(1).write.mode("overwrite").parquet(tmp)
        target = f"{export_root}/{feed}"
        os.makedirs(f"{target}/part{part}", exist_ok=True)
        for i, f in enumerate(glob.glob(f"{tmp}/*.parquet")):
            dest = f"{target}/part{part}/{i}.parquet"
            os.replace(f, dest)
            os.utime(dest, (stamp, stamp))
        dirs[feed] = target
    return dirs


@pytest.fixture(scope="module")
def live_run(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    exports = f"{root}/exports"
    dirs = add_export_files(spark, small, exports, 0, 1_000_000)
    add_export_files(spark, small, exports, 1, 2_000_000)
    as_of = dt.date(2021, 1, 14)
    # First run sees two periods, one file per trigger; it stops there.
    keep_current(spark, dirs, f"{root}/live", as_of=as_of, max_files_per_trigger=1)
    add_export_files(spark, small, exports, 2, 3_000_000)
    # The rerun resumes after the committed batches.
    live = keep_current(spark, dirs, f"{root}/live", as_of=as_of, max_files_per_trigger=1)
    return root, dirs, live


def test_stored_facts_equal_the_batch_fact_table(spark, small, live_run):
    _, _, live = live_run
    assert diff(spark_rows(stored_facts(live)), spark_rows(jobs.fact_table(spark, small))) == ""


def test_stored_reports_equal_the_batch_reports(spark, small, live_run):
    _, _, live = live_run
    assert diff(spark_rows(stored_daily(live)), spark_rows(jobs.daily_report(spark, small))) == ""
    assert diff(spark_rows(stored_detail(live)), spark_rows(jobs.detail_report(spark, small))) == ""


def test_applying_again_changes_nothing(spark, small, live_run):
    root, dirs, live = live_run
    before = spark_rows(stored_facts(live))
    again = keep_current(spark, dirs, f"{root}/live", as_of=live.as_of)
    assert diff(spark_rows(stored_facts(again)), before) == ""


def test_an_export_delivered_again_is_skipped(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("again"))
    dirs = add_export_files(spark, small, f"{root}/exports", 2, 1_000_000)
    first = keep_current(spark, dirs, f"{root}/live", as_of=dt.date(2021, 1, 14))
    before = spark_rows(stored_facts(first))
    for feed in FEED_NAMES:
        os.makedirs(f"{dirs[feed]}/again")
        for f in glob.glob(f"{dirs[feed]}/part2/*.parquet"):
            copy = f.replace("/part2/", "/again/")
            with open(f, "rb") as src, open(copy, "wb") as dst:
                dst.write(src.read())
            os.utime(copy, (2_000_000, 2_000_000))
    again = keep_current(spark, dirs, f"{root}/live", as_of=dt.date(2021, 1, 14))
    assert diff(spark_rows(stored_facts(again)), before) == ""


def test_landing_accounts_for_every_export_once(spark, small, live_run):
    root, dirs, _ = live_run
    acc = land_exports(spark, dirs, f"{root}/landing", max_files_per_trigger=1)
    again = land_exports(spark, dirs, f"{root}/landing")
    assert diff(spark_rows(acc), spark_rows(again)) == ""
    per_feed = {r.feed: r.rows for r in acc.groupBy("feed").agg(F.sum("rows").alias("rows")).collect()}
    assert per_feed == {f: read_table(spark, small, f).count() for f in FEED_NAMES}
    assert acc.count() == sum(read_table(spark, small, f).select("exported_at").distinct().count() for f in FEED_NAMES)


@pytest.mark.parametrize("per_trigger", [1, 100])
def test_split_and_repeated_deliveries_land_once(spark, tmp_path, per_trigger):
    # Made-up rows: one export in two equal parts, delivered twice.
    row = ("2020-05-01", "c1_msk", 1, "MOBILE", "yandex", "сеть", "Карты", 10, 1, 1.5, dt.datetime(2020, 5, 2, 5))
    dirs = {feed: f"{tmp_path}/{feed}" for feed in FEED_NAMES}
    for folder in dirs.values():
        os.makedirs(folder)
    part = spark.createDataFrame([row] * 3, FEED_SCHEMAS[DIRECT]).coalesce(1)
    for stamp, name in enumerate(["first", "second"], start=1):
        for _ in range(2):
            part.write.mode("append").parquet(f"{dirs[DIRECT]}/{name}")
        for file in glob.glob(f"{dirs[DIRECT]}/{name}/*.parquet"):
            os.utime(file, (stamp * 1000, stamp * 1000))
    for feed in FEED_NAMES[1:]:
        spark.createDataFrame([], FEED_SCHEMAS[feed]).write.parquet(f"{dirs[feed]}/none")
    landed = land_exports(spark, dirs, f"{tmp_path}/out", max_files_per_trigger=per_trigger)
    assert [r.rows for r in landed.collect()] == [6]


def test_files_outside_a_delivery_stop_the_landing(spark, tmp_path):
    # Made-up rows: one export in two parts, directly in the feed's folder.
    row = ("2020-05-01", "c1_msk", 1, "MOBILE", "yandex", "сеть", "Карты", 10, 1, 1.5, dt.datetime(2020, 5, 2, 5))
    dirs = {feed: f"{tmp_path}/{feed}" for feed in FEED_NAMES}
    for feed in FEED_NAMES[1:]:
        spark.createDataFrame([], FEED_SCHEMAS[feed]).write.parquet(f"{dirs[feed]}/none")
    spark.createDataFrame([row] * 4, FEED_SCHEMAS[DIRECT]).repartition(2).write.parquet(dirs[DIRECT])
    with pytest.raises(Exception, match="folder of its own"):
        land_exports(spark, dirs, f"{tmp_path}/out")


def test_run_day_follows_exports_in_delivery_folders(spark, small, tmp_path):
    dirs = add_export_files(spark, small, f"{tmp_path}/exports", 0, 1_000_000)
    latest = max(
        read_table(spark, small, feed).filter(F.col("exported_at") < CUTS[0]).agg(F.max("exported_at")).first()[0]
        for feed in FEED_NAMES
    )
    assert latest_export_day_in(spark, dirs) == latest.date()


def test_a_moved_run_day_is_rebuilt_without_new_exports(spark, small, tmp_path):
    dirs = {}
    for part, stamp in enumerate((1_000_000, 2_000_000, 3_000_000)):
        dirs = add_export_files(spark, small, f"{tmp_path}/exports", part, stamp)
    for as_of in (dt.date(2021, 1, 12), dt.date(2021, 1, 13)):
        live = keep_current(spark, dirs, f"{tmp_path}/live", outputs=("facts", "daily_report"), as_of=as_of)
        assert diff(spark_rows(stored_facts(live)), spark_rows(jobs.fact_table(spark, small, as_of=as_of))) == ""
        assert diff(spark_rows(stored_daily(live)), spark_rows(jobs.daily_report(spark, small, as_of=as_of))) == ""


def test_rows_with_unreadable_dates_count_as_dated(spark, tmp_path):
    # Made-up rows of one export: a date, a date that no loader reads, and none.
    row = ("c1_msk", 1, "MOBILE", "yandex", "сеть", "Карты", 10, 1, 1.5, dt.datetime(2020, 5, 2, 5))
    dirs = {feed: f"{tmp_path}/{feed}" for feed in FEED_NAMES}
    for feed in FEED_NAMES[1:]:
        spark.createDataFrame([], FEED_SCHEMAS[feed]).write.parquet(f"{dirs[feed]}/none")
    rows = [(d, *row) for d in ("2020-05-01", "01.05.2020", None)]
    spark.createDataFrame(rows, FEED_SCHEMAS[DIRECT]).coalesce(1).write.parquet(f"{dirs[DIRECT]}/one")
    landed = land_exports(spark, dirs, f"{tmp_path}/out").collect()
    assert [(r.rows, r.dated_rows, r.earliest_date) for r in landed] == [(3, 2, dt.date(2020, 5, 1))]


def test_exports_are_found_by_export_time_alone_in_folders_of_any_name(spark, tmp_path):
    # Made-up rows of one export.
    row = ("2020-05-01", "c1_msk", 1, "MOBILE", "yandex", "сеть", "Карты", 10, 1, 1.5, dt.datetime(2020, 5, 2, 5))
    dirs = {feed: f"{tmp_path}/{feed}" for feed in FEED_NAMES}
    for feed in FEED_NAMES[1:]:
        spark.createDataFrame([], FEED_SCHEMAS[feed]).write.parquet(f"{dirs[feed]}/none")
    spark.createDataFrame([row] * 2, FEED_SCHEMAS[DIRECT]).coalesce(1).write.parquet(f"{dirs[DIRECT]}/1 of 2 [50%] выгрузка")
    assert not {"date", "campaign_name", "cost"} & set(export_stream(spark, dirs).columns)
    assert [r.rows for r in land_exports(spark, dirs, f"{tmp_path}/out").collect()] == [2]
