from pyspark.sql import functions as F

from kopek.plans import audits
from kopek.sources.tables import FEED_NAMES, read_table


def test_validation_writes_every_row_once_with_its_reason(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    counts = audits.validate_feeds(spark, folder, out_dir=scratch).collect()
    assert counts and all(r.reason != audits.ACCEPTED for r in counts)
    quarantined = {}
    for r in counts:
        quarantined[r.feed] = quarantined.get(r.feed, 0) + r.rows
    for feed in FEED_NAMES:
        written = spark.read.parquet(f"{scratch}/{feed}")
        total = read_table(spark, folder, feed).count()
        assert written.count() == total
        accepted = written.filter(F.col("reason") == audits.ACCEPTED).count()
        assert accepted + quarantined.get(feed, 0) == total
        assert {r.reason for r in written.select("reason").distinct().collect()} <= {audits.ACCEPTED, *audits.REASONS}


def test_repeated_rows_always_give_three_feeds(spark, data_root):
    rows = audits.feed_repeated_rows(spark, f"{data_root}/odd").collect()
    assert sorted(r.feed for r in rows) == sorted(FEED_NAMES)
    assert all(r.extra_rows >= r.repeated_groups for r in rows)
