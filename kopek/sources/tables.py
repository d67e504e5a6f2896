"""The three raw feeds of the report: schemas and Parquet tables.

A feed folder holds one Parquet table per feed, named ``direct_spend``,
``ga_spend`` and ``crm_outcomes``.  Reads are lazy: Catalyst prunes the
columns each job uses and pushes its filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DIRECT = "direct_spend"
GA = "ga_spend"
CRM = "crm_outcomes"
FEED_NAMES = (DIRECT, GA, CRM)

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

FEED_SCHEMAS: dict[str, T.StructType] = {
    DIRECT: T.StructType(
        [
            T.StructField("date", _S),
            T.StructField("campaign_name", _S),
            T.StructField("ad_group_id", _L),
            T.StructField("device", _S),
            T.StructField("source", _S),
            T.StructField("placement", _S),
            T.StructField("product", _S),
            T.StructField("impressions", _L),
            T.StructField("clicks", _L),
            T.StructField("cost", _D),
            T.StructField("exported_at", _TS),
        ]
    ),
    GA: T.StructType(
        [
            T.StructField("date", _S),
            T.StructField("source_medium", _S),
            T.StructField("campaign_name", _S),
            T.StructField("device", _S),
            T.StructField("source", _S),
            T.StructField("placement", _S),
            T.StructField("product", _S),
            T.StructField("ga_impressions", _L),
            T.StructField("ga_clicks", _L),
            T.StructField("ga_cost", _D),
            T.StructField("exported_at", _TS),
        ]
    ),
    CRM: T.StructType(
        [
            T.StructField("date", _S),
            T.StructField("campaign_name", _S),
            T.StructField("device", _S),
            T.StructField("source", _S),
            T.StructField("placement", _S),
            T.StructField("product", _S),
            T.StructField("goal", _L),
            T.StructField("transactions", _L),
            T.StructField("transaction_revenue", _D),
            T.StructField("exported_at", _TS),
        ]
    ),
}

# Repeated names and dates make a feed row about 9 bytes in Parquet and 20 times
# that in memory, so a task gets less of a feed's files than Spark's 128 MB.
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
DEFAULT_SPLIT, FEED_SPLIT = "134217728b", 16 << 20

# For the same reason a task gets less of a shuffle than Spark's 64 MB.  Spark
# merges the partitions of a shuffle up to this size but splits none, so larger
# feeds need more of them: one for each ``FEED_PART`` bytes of their files.
SHUFFLE_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FEED_SHUFFLE, FEED_PART = 8 << 20, 4 << 20

# The amount column of each feed: spend for the two ad feeds, revenue for CRM.
FEED_AMOUNT = {DIRECT: "cost", GA: "ga_cost", CRM: "transaction_revenue"}


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds of one run."""

    direct: DataFrame
    ga: DataFrame
    crm: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {DIRECT: self.direct, GA: self.ga, CRM: self.crm}

    def map(self, fn) -> "Feeds":
        """Applies ``fn(name, df)`` to every feed."""
        return Feeds(fn(DIRECT, self.direct), fn(GA, self.ga), fn(CRM, self.crm))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of the files in ``path``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def fit_shuffles(spark: SparkSession, paths: Iterable[str]) -> None:
    """Lets a task read a bounded part of a shuffle, however large the feeds in ``paths`` are.

    A partition size of the session's own stays, and so does a larger number of partitions.
    """
    if spark.conf.get(SHUFFLE_SIZE, None) is None:
        spark.conf.set(SHUFFLE_SIZE, str(FEED_SHUFFLE))
    parts = sum(_stored_bytes(spark, path) for path in paths) // FEED_PART
    if parts > int(spark.conf.get(SHUFFLE_PARTS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_PARTS, str(parts))


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """The three raw feeds stored as Parquet tables in ``folder``.

    Unless the session has sizes of its own for splits and shuffles, it gets
    such that a task's rows fit in memory, however large the feeds are.
    """
    if spark.conf.get(SPLIT_SIZE) == DEFAULT_SPLIT:
        spark.conf.set(SPLIT_SIZE, str(FEED_SPLIT))
    feeds = Feeds(
        read_table(spark, folder, DIRECT),
        read_table(spark, folder, GA),
        read_table(spark, folder, CRM),
    )
    fit_shuffles(spark, [table_path(folder, name) for name in FEED_NAMES])
    return feeds
