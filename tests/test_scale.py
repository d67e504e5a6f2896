"""What keeps jobs in bounds on large feeds, read from their plans."""

import datetime as dt

import pytest

from feeds import crm_row, make_feeds, write_feeds
from kopek.operators.snapshots import expand_feeds, run_day_range, with_first_days
from kopek.sources import tables
from kopek.sources.tables import SHUFFLE_PARTS, SHUFFLE_SIZE, SPLIT_SIZE, read_feeds
from kopek.streaming.exports import first_deliveries

DAY = dt.date(2021, 1, 14)


@pytest.fixture()
def no_small_tables(spark):
    """Spark knows no table to be small, as with large feeds."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_does_not_shuffle_the_rows(spark, no_small_tables):
    batch = spark.createDataFrame([], "feed string, exported_at timestamp_ntz, delivery string, delivered_at timestamp")
    applied = spark.createDataFrame([], "feed string, exported_at timestamp_ntz, landed string")
    assert "BroadcastHashJoin [feed" in plan(first_deliveries(batch, applied))


def test_backfills_do_not_gather_a_run_day_in_one_task(spark, no_small_tables):
    feeds = make_feeds(spark, crm=[crm_row()])
    expanded = expand_feeds(feeds, DAY, DAY, lambda d: d)
    found = plan(with_first_days(feeds, expanded, run_day_range(spark, DAY, DAY)).crm)
    assert "BroadcastHashJoin" in found and "SortMergeJoin" not in found


def test_feeds_are_read_in_small_splits_unless_the_session_says_otherwise(spark, scratch):
    folder = write_feeds(make_feeds(spark, crm=[crm_row()]), f"{scratch}/feeds")
    before = spark.conf.get(SPLIT_SIZE)
    try:
        for given, expected in ((str(128 << 20) + "b", 16 << 20), ("1000000", 1000000)):
            spark.conf.set(SPLIT_SIZE, given)
            read_feeds(spark, folder)
            assert int(spark.conf.get(SPLIT_SIZE).rstrip("b")) == expected
    finally:
        spark.conf.set(SPLIT_SIZE, before)


@pytest.fixture()
def own_sizes(spark):
    """The session's settings for shuffles come back after the test."""
    keys = (SHUFFLE_SIZE, SHUFFLE_PARTS)
    before = {key: spark.conf.get(key, None) for key in keys}
    for key in keys:
        spark.conf.unset(key)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_tasks_read_small_parts_of_shuffles_unless_the_session_says_otherwise(spark, scratch, own_sizes):
    folder = write_feeds(make_feeds(spark, crm=[crm_row()]), f"{scratch}/feeds")
    read_feeds(spark, folder)
    assert int(spark.conf.get(SHUFFLE_SIZE)) == 8 << 20
    spark.conf.set(SHUFFLE_SIZE, "1000000")
    read_feeds(spark, folder)
    assert spark.conf.get(SHUFFLE_SIZE) == "1000000"


def test_larger_feeds_get_more_shuffle_partitions(spark, scratch, own_sizes, monkeypatch):
    folder = write_feeds(make_feeds(spark, crm=[crm_row()]), f"{scratch}/feeds")
    read_feeds(spark, folder)
    assert spark.conf.get(SHUFFLE_PARTS, None) is None
    monkeypatch.setattr(tables, "FEED_PART", 100)
    parts = read_feeds(spark, folder).crm.orderBy("date")
    assert int(spark.conf.get(SHUFFLE_PARTS)) > 8
    assert f"NULLS FIRST, {spark.conf.get(SHUFFLE_PARTS)})" in plan(parts)
