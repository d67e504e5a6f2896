"""Feed exports as a stream, and their landing in raw tables.

Each feed's daily exports arrive as files in a folder; Spark's file source
reads them oldest first, a bounded number of files per micro-batch.  The
three feeds are read as one query (a union of the three file streams), so
every micro-batch is processed once, in order, by one ``foreachBatch``.
The stream only tells which exports each new file holds; a batch's rows are
read from its files when they are landed.

An export counts once, however often it is delivered.  A delivery is a folder
of files below the feed's folder.  All files of an export's first delivery are
landed, whichever micro-batches they fall into; later deliveries are skipped.
A file in the feed's folder itself could be a part of an export or a repeat of
it, so it stops the stream with an error.

Landing is idempotent per micro-batch: a batch's rows go to the partition
``batch=<batch id>`` of the feed's raw table, replaced as a whole if Spark
replays the batch after a stop.  So with the checkpoint, no export is lost
or landed twice.  Each export's earliest and latest row date are recorded,
so a later step that needs some days reads only the batches that hold them;
inside a batch the rows are sorted by date, so Parquet statistics skip the
rest.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kopek.operators.snapshots import row_date
from kopek.sources.tables import FEED_NAMES, FEED_SCHEMAS

FEED = "feed"
DAY = "day"
BATCH = "batch"
DELIVERY = "delivery"
FILE = "file"

# File-source options: exports are replayed whole however old their files
# are, so the age limit is far beyond any history kept.
MAX_FILE_AGE = "36500d"


def _folder_path(spark: SparkSession, folder: str) -> str:
    """The absolute path of ``folder`` as file paths spell it, without its store."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getRawPath()


def export_stream(spark: SparkSession, export_dirs: Mapping[str, str], max_files_per_trigger: int = 100) -> DataFrame:
    """One stream of the exports that arrive for all feeds.

    Columns: ``feed``, ``exported_at``, the ``file``, when it was delivered
    and the feed's folder.  No other column of the files is read.
    """
    parts = []
    for feed in FEED_NAMES:
        s = (
            spark.readStream.schema(FEED_SCHEMAS[feed])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", MAX_FILE_AGE)
            .option("recursiveFileLookup", "true")
            .parquet(export_dirs[feed])
        )
        parts.append(
            s.select(
                F.lit(feed).alias(FEED), "exported_at",
                F.col("_metadata.file_path").alias(FILE),
                F.col("_metadata.file_modification_time").alias("delivered_at"),
                F.lit(_folder_path(spark, export_dirs[feed])).alias("folder"),
            )
        )
    return reduce(DataFrame.union, parts)


def arrived_exports(batch: DataFrame) -> DataFrame:
    """One row per export and file of a micro-batch, with its ``delivery``."""
    parent = F.regexp_extract(FILE, "^(.*)/[^/]*$", 1)
    loose = F.regexp_replace(parent, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "") == F.col("folder")
    error = F.concat(F.lit("Each delivery needs a folder of its own below the feed's folder: "), FILE)
    delivery = F.when(loose, F.raise_error(error).cast("string")).otherwise(parent)
    return batch.distinct().select(FEED, "exported_at", FILE, "delivered_at", delivery.alias(DELIVERY))


def _readable(file: str) -> str:
    """The path of a file that ``_metadata`` names, as Spark's readers take it."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(file))


def export_rows(exports: DataFrame, feed: str) -> DataFrame:
    """The feed's rows that belong to ``exports``, read from their files."""
    spark = exports.sparkSession
    wanted = exports.filter(F.col(FEED) == feed).select(FILE, "exported_at")
    files = [_readable(r[FILE]) for r in wanted.select(FILE).distinct().collect()]
    if not files:
        return spark.createDataFrame([], FEED_SCHEMAS[feed])
    rows = spark.read.schema(FEED_SCHEMAS[feed]).parquet(*files).withColumn(FILE, F.col("_metadata.file_path"))
    return rows.join(F.broadcast(wanted), [FILE, "exported_at"], "left_semi").select(*FEED_SCHEMAS[feed].names)


def raw_path(raw_dir: str, feed: str) -> str:
    return f"{raw_dir}/{feed}"


def accounting_path(raw_dir: str) -> str:
    return f"{raw_dir}/_exports"


def applied_exports(spark: SparkSession, raw_dir: str, before_batch: int) -> DataFrame | None:
    """``feed, exported_at, landed`` (the delivery) of every export landed by
    an earlier batch, or None before the first batch."""
    if before_batch == 0:
        return None
    earlier = read_accounting(spark, raw_dir).filter(F.col(BATCH) < before_batch)
    return earlier.groupBy(FEED, "exported_at").agg(F.min(DELIVERY).alias("landed"))


def first_deliveries(batch: DataFrame, applied: DataFrame | None) -> DataFrame:
    """The batch's rows that belong to the first delivery of their export."""
    first = batch.groupBy(FEED, "exported_at").agg(F.min(F.struct("delivered_at", DELIVERY))[DELIVERY].alias("first"))
    if applied is not None:
        first = first.join(applied, [FEED, "exported_at"], "left").withColumn("first", F.coalesce("landed", "first"))
    first = first.select(FEED, "exported_at", F.col("first").alias(DELIVERY))
    # One row per export; the batch itself is not shuffled.
    return batch.join(F.broadcast(first), [FEED, "exported_at", DELIVERY], "left_semi")


def land_batch(batch: DataFrame, batch_id: int, raw_dir: str) -> set:
    """Appends one micro-batch to the raw tables and records its exports.

    Rows of an export that another delivery brought first are skipped.  Replaying a batch replaces exactly what
    it wrote before.  Returns the distinct row dates of the landed rows (one
    value per calendar day).
    """
    spark = batch.sparkSession
    # These tables have one row per export and file, so one task holds them.
    arrived = arrived_exports(batch).coalesce(1).persist()
    first = first_deliveries(arrived, applied_exports(spark, raw_dir, batch_id)).coalesce(1).persist()
    try:
        parts = []
        for feed in FEED_NAMES:
            path = f"{raw_path(raw_dir, feed)}/{BATCH}={batch_id}"
            # Sorted by date inside each file, so Parquet row-group
            # statistics let a later read of a few days skip the rest.
            rows = export_rows(first, feed).withColumn(DAY, row_date(feed)).sortWithinPartitions(DAY)
            rows.write.mode("overwrite").parquet(path)
            landed = spark.read.schema(rows.schema).parquet(path)
            counts = landed.groupBy("exported_at", DAY, "date").agg(F.count(F.lit(1)).alias("rows"))
            parts.append(counts.withColumn(FEED, F.lit(feed)))
        return record_exports(reduce(DataFrame.union, parts), first, f"{accounting_path(raw_dir)}/{BATCH}={batch_id}")
    finally:
        first.unpersist()
        arrived.unpersist()


def record_exports(counts: DataFrame, first: DataFrame, path: str) -> set:
    """Writes the accounting of a batch's landed exports; returns their row dates.

    ``counts`` has the rows per feed, export, ``day`` and date text, ``first``
    the delivery that each export came with.
    """
    counts = counts.coalesce(1).persist()
    try:
        exports = counts.groupBy(FEED, "exported_at").agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(F.col("date").isNotNull(), F.col("rows")).otherwise(0)).alias("dated_rows"),
            F.min(DAY).alias("earliest_date"),
            F.max(DAY).alias("latest_date"),
            F.min("date").alias("earliest_text"),
        )
        deliveries = first.groupBy(FEED, "exported_at").agg(F.min(DELIVERY).alias(DELIVERY))
        exports.join(F.broadcast(deliveries), [FEED, "exported_at"]).write.mode("overwrite").parquet(path)
        return {r[DAY] for r in counts.filter(F.col(DAY).isNotNull()).select(DAY).distinct().collect()}
    finally:
        counts.unpersist()


def raw_schema(feed: str) -> T.StructType:
    return T.StructType(
        [*FEED_SCHEMAS[feed].fields, T.StructField(DAY, T.DateType()), T.StructField(BATCH, T.LongType())]
    )


def read_raw(spark: SparkSession, raw_dir: str, feed: str) -> DataFrame:
    """A feed's landed rows (with ``day`` and ``batch``)."""
    return spark.read.schema(raw_schema(feed)).parquet(raw_path(raw_dir, feed))


def batches_holding(spark: SparkSession, raw_dir: str, days, up_to_batch: int) -> dict[str, list[int]]:
    """Per feed, the batches (up to ``up_to_batch``) with an export whose
    date range meets ``days``, from the per-export accounting."""
    wanted = sorted(days)
    acc = read_accounting(spark, raw_dir).filter(
        (F.col(BATCH) <= up_to_batch)
        & (F.col("earliest_date") <= F.lit(wanted[-1]))
        & (F.col("latest_date") >= F.lit(wanted[0]))
    )
    out: dict[str, list[int]] = {feed: [] for feed in FEED_NAMES}
    for r in acc.select(FEED, BATCH).distinct().collect():
        out[r[FEED]].append(r[BATCH])
    return {feed: sorted(b) for feed, b in out.items()}


def read_raw_days(spark: SparkSession, raw_dir: str, feed: str, days, batches: list[int]) -> DataFrame:
    """A feed's rows dated on one of ``days`` from the given batches."""
    base = raw_path(raw_dir, feed)
    if not batches:
        return spark.createDataFrame([], raw_schema(feed))
    paths = [f"{base}/{BATCH}={b}" for b in batches]
    raw = spark.read.schema(raw_schema(feed)).option("basePath", base).parquet(*paths)
    return raw.filter(F.col(DAY).isin(sorted(days)))


def read_accounting(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per batch and export: rows, dated rows, earliest and latest date, and
    the smallest date text."""
    return spark.read.parquet(accounting_path(raw_dir))


def landing_accounting(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per landed export: rows, dated rows, earliest and latest date."""
    return read_accounting(spark, raw_dir).groupBy(FEED, "exported_at").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("dated_rows").cast("bigint").alias("dated_rows"),
        F.min("earliest_date").alias("earliest_date"),
        F.max("latest_date").alias("latest_date"),
    )


def run_to_end(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes every export available now, batch by batch, then stops.

    Progress is kept in ``checkpoint``; a later call resumes after the last
    committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_exports(
    spark: SparkSession,
    export_dirs: Mapping[str, str],
    out_dir: str,
    max_files_per_trigger: int = 100,
) -> DataFrame:
    """Lands every available export into raw tables under ``out_dir``;
    returns the accounting of all exports landed so far."""
    raw_dir = f"{out_dir}/raw"

    def process(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, raw_dir)

    run_to_end(export_stream(spark, export_dirs, max_files_per_trigger), process, f"{out_dir}/_checkpoint")
    return landing_accounting(spark, raw_dir)

