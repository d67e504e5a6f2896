import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from feeds import crm_row, direct_row, make_feeds, write_feeds
from frames import diff, spark_rows
from kopek.plans import files
from kopek.sources.csv_feed import read_feed_csv, read_text_lines, write_report_csv
from kopek.sources.tables import FEED_SCHEMAS


def tricky_crm(spark):
    # Made-up outcome rows with text that CSV must quote or keep as it is.
    rows = [
        crm_row(campaign_name='c1;"quoted";x', device="Desktop", transaction_revenue=10.9),
        crm_row(campaign_name="c2_multi\nline", source=None, transaction_revenue=None),
        crm_row(campaign_name="c3_trailing  ", placement="сеть", product="Брендовые x"),
        crm_row(campaign_name=" c4_leading", transaction_revenue=1e-7, goal=3, transactions=2),
        crm_row(date=None, campaign_name=None, device=None, product=None),
    ]
    feeds = make_feeds(spark, crm=rows, crm_first=False)
    return feeds.crm.withColumn(
        "exported_at", F.lit(dt.datetime(2021, 1, 14, 6, 0, 0, 123456)).cast("timestamp_ntz")
    )


@pytest.mark.parametrize("encoding", ["cp1251", "utf-8"])
def test_feed_round_trip_binds_by_header(spark, scratch, encoding):
    crm = tricky_crm(spark)
    reordered = crm.select(*reversed(crm.columns))
    path = f"{scratch}/crm"
    write_report_csv(reordered, path, encoding=encoding)
    back = read_feed_csv(spark, path, FEED_SCHEMAS["crm_outcomes"], encoding=encoding)
    assert back.columns == crm.columns
    assert diff(spark_rows(back), spark_rows(crm)) == ""


def test_header_names_and_null_tokens(spark, scratch):
    path = f"{scratch}/feed.csv"
    with open(path, "w", encoding="cp1251") as f:
        f.write("Cost;Date;CampaignName\n1.5;2021-01-13;кампания\nNA;2021-01-12;N/A\n")
    schema = FEED_SCHEMAS["direct_spend"]
    picked = type(schema)([schema["date"], schema["campaign_name"], schema["cost"]])
    back = read_feed_csv(
        spark, path, picked, encoding="cp1251",
        header_names={"Date": "date", "CampaignName": "campaign_name", "Cost": "cost"},
        null_values=("NA", "N/A"),
    )
    assert [tuple(r) for r in back.collect()] == [("2021-01-13", "кампания", 1.5), ("2021-01-12", None, None)]


def test_missing_header_is_an_error(spark, scratch):
    path = f"{scratch}/feed.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("date;campaign_name\n2021-01-13;a\n")
    with pytest.raises(ValueError, match="header lacks"):
        read_feed_csv(spark, path, FEED_SCHEMAS["direct_spend"])


def test_report_file_is_one_headed_cp1251_file_replaced_on_rewrite(spark, scratch):
    feeds = make_feeds(spark, direct=[direct_row(date=d, cost=1234567.8) for d in ("2021-01-12", "2021-01-13")])
    folder = write_feeds(feeds, f"{scratch}/feeds")
    out = f"{scratch}/daily"
    for _ in range(2):
        lines = files.daily_report_file_lines(spark, folder, out_dir=out).collect()
    parts = glob.glob(f"{out}/*.csv")
    assert len(parts) == 1
    raw = open(parts[0], "rb").read()
    header = raw.split(b"\n")[0].decode("cp1251")
    assert header == "date;weekday;clicks;cost;goals;transactions;revenue;cpc;cr;cpo;cps;vps"
    # One click: the cost-per-click epsilon cuts 1,234,567.80 to 1,234,567.78.
    assert [(r.line_no, r.line) for r in lines] == [
        (1, "2021-01-13;2;1;1,234,567.80;0;0;0;1,234,567.78;0.00;1,234,567;12,346;0"),
        (2, "2021-01-12;1;1;1,234,567.80;0;0;0;1,234,567.78;0.00;1,234,567;12,346;0"),
    ]
    assert read_text_lines(spark, out).count() == 2
    assert os.path.isdir(out)


def test_characters_outside_the_encoding_stop_the_write(spark, scratch):
    df = spark.createDataFrame([("中文_x", 1)], "campaign string, n int")
    with pytest.raises(Exception, match="MALFORMED_CHARACTER_CODING"):
        write_report_csv(df, f"{scratch}/cp1251")
    assert write_report_csv(df, f"{scratch}/utf8", encoding="utf-8") == 1


def test_every_file_is_bound_by_its_own_header(spark, scratch):
    spark.createDataFrame([("a", "b")], "x string, y string").coalesce(1).write.option("header", True).option("sep", ";").csv(f"{scratch}/in")
    spark.createDataFrame([("b", "a", "c")], "y string, x string, z string").coalesce(1).write.mode("append").option("header", True).option("sep", ";").csv(f"{scratch}/in")
    schema = spark.createDataFrame([], "x string, y string").schema
    assert [tuple(r) for r in read_feed_csv(spark, f"{scratch}/in", schema).collect()] == [("a", "b")] * 2


@pytest.mark.parametrize("name,split", [("one line", True), ("two\nlines", False)])
def test_a_large_file_is_split_unless_fields_hold_line_breaks(spark, scratch, name, split):
    rows = spark.createDataFrame([(f'{name}; "{i}"', i) for i in range(3000)], "name string, n int")
    write_report_csv(rows, f"{scratch}/in")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        back = read_feed_csv(spark, f"{scratch}/in", rows.schema, encoding="cp1251")
        assert (back.rdd.getNumPartitions() > 1) == split
        assert sorted(back.collect()) == sorted(rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_compressed_files_are_read_like_plain_ones(spark, scratch):
    crm = tricky_crm(spark)
    write_report_csv(crm, f"{scratch}/crm", encoding="cp1251", compression="gzip")
    assert glob.glob(f"{scratch}/crm/*.csv.gz")
    back = read_feed_csv(spark, f"{scratch}/crm", FEED_SCHEMAS["crm_outcomes"], encoding="cp1251")
    assert diff(spark_rows(back), spark_rows(crm)) == ""
