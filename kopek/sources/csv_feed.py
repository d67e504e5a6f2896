"""Semicolon-separated CSV feeds and report files, in cp1251 or UTF-8.

Feeds arrive as headed CSV exports.  Columns are bound by header name, not
position: every column is read as text and then cast to the feed's type, so
a reordered export reads the same.  Report files are written the same way
they are read: one header line, ``;`` between fields, fields holding ``;``,
quotes or line breaks double-quoted, nulls as empty fields.

Spark 4 accepts only a few standard charsets unless
``spark.sql.legacy.javaCharsets`` is on; the reader and writer switch it on
for the session when asked for another Java charset such as cp1251.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kopek.sources.tables import CRM, DIRECT, FEED_NAMES, FEED_SCHEMAS, GA, Feeds, fit_shuffles

LEGACY_CHARSETS = "spark.sql.legacy.javaCharsets"
STANDARD_CHARSETS = frozenset({"us-ascii", "iso-8859-1", "utf-8", "utf-16be", "utf-16le", "utf-16", "utf-32"})
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _charset(encoding: str) -> str:
    e = encoding.lower().replace("_", "-")
    return {"utf8": "utf-8", "cp1251": "windows-1251"}.get(e, e)


def allow_charset(spark: SparkSession, encoding: str) -> str:
    """The Java charset name for ``encoding``, enabling legacy charsets on
    the session when Spark would otherwise refuse it."""
    cs = _charset(encoding)
    if cs not in STANDARD_CHARSETS:
        spark.conf.set(LEGACY_CHARSETS, "true")
    return cs


def csv_options(sep: str, charset: str) -> dict[str, str]:
    # Spark trims white space around values on write by default; campaign
    # names keep their trailing and no-break spaces.
    return {
        "header": "true",
        "sep": sep,
        "encoding": charset,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def _typed(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(c, F.lit(TIMESTAMP_TEXT))
    return c.cast(dtype)


def files_by_header(spark: SparkSession, path: str, charset: str, sep: str) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path``, grouped by their header lines.

    Only the first line of each file is read here; empty files are left out.
    Files whose names say that they are compressed, such as ``*.csv.gz``, are
    decompressed.
    """
    jvm, found = spark._jvm, {}
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark._jsc.hadoopConfiguration())
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    for row in files.select("path").sort("path").toLocalIterator():
        file = jvm.org.apache.hadoop.fs.Path(row["path"])
        stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
        codec = codecs.getCodec(file)
        if codec is not None:
            stream = codec.createInputStream(stream)
        try:
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, charset)).readLine()
        finally:
            stream.close()
        if line:
            found.setdefault(tuple(next(csv.reader([line], delimiter=sep))), []).append(row["path"])
    return found


def has_broken_lines(spark: SparkSession, files: Sequence[str]) -> bool:
    """Whether some quoted field holds a line break, which leaves a line with an odd number of quotes."""
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(list(files)).where(quotes % 2 == 1).isEmpty()


def read_feed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    encoding: str = "utf-8",
    sep: str = ";",
    header_names: Mapping[str, str] | None = None,
    null_values: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Reads the headed CSV files of a feed and returns them with
    ``schema``'s columns and types, each file bound by its own header.

    ``header_names`` maps a header to a schema column where they differ.
    Empty fields are null; so is any text in ``null_values``.  With
    ``multiline`` quoted fields may hold line breaks.  Where some do, each file
    is read by one task; all other files are split over many.
    A header that the schema needs but a file lacks is an error, and so is
    text that does not cast to its column's type.
    """
    charset = allow_charset(spark, encoding)
    names = header_names or {}
    parts = []
    for header, files in files_by_header(spark, path, charset, sep).items():
        places = {names.get(h, h): i for i, h in enumerate(header)}
        missing = [f.name for f in schema.fields if f.name not in places]
        if missing:
            raise ValueError(f"{files[0]}: header lacks columns {missing}")
        # Only ASCII-compatible text can be split or searched as bytes.
        whole = multiline and (charset.startswith("utf-16") or charset.startswith("utf-32") or has_broken_lines(spark, files))
        raw = (
            spark.read.schema(T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))]))
            .options(**csv_options(sep, charset))
            .option("multiLine", str(whole).lower())
            .option("mode", "FAILFAST")
            .csv(files)
        )
        cols = []
        for f in schema.fields:
            c = F.col(f"c{places[f.name]}")
            if null_values:
                c = F.when(c.isin(list(null_values)), F.lit(None)).otherwise(c)
            cols.append(_typed(c, f.dataType).alias(f.name))
        parts.append(raw.select(*cols))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.union, parts)


#: Header names of the delivered exports and the feed columns that they stand for.
COMMON_HEADERS = {
    "Date": "date",
    "CampaignName": "campaign_name",
    "Device": "device",
    "источник": "source",
    "поиск/сеть": "placement",
    "продукт": "product",
}
FEED_HEADERS = {
    DIRECT: COMMON_HEADERS | {"Impressions": "impressions", "Clicks": "clicks", "Cost": "cost"},
    GA: COMMON_HEADERS | {
        "SourceMedium": "source_medium", "gaimpressions": "ga_impressions", "gaClicks": "ga_clicks", "gaCost": "ga_cost",
    },
    CRM: COMMON_HEADERS | {"goal": "goal", "transactions": "transactions", "transaction_revenue": "transaction_revenue"},
}
FEED_ENCODINGS = {DIRECT: "cp1251", GA: "utf-8", CRM: "cp1251"}


def read_delivered_feeds(spark: SparkSession, dirs: Mapping[str, str]) -> Feeds:
    """The three feeds from the folders that their CSV exports are delivered in.

    ``dirs`` names a folder per feed.  The feeds have the columns that the
    exports have, so there is no ``exported_at``.
    """

    def read(feed: str) -> DataFrame:
        named = FEED_HEADERS[feed].values()
        schema = T.StructType([f for f in FEED_SCHEMAS[feed].fields if f.name in named])
        return read_feed_csv(spark, dirs[feed], schema, FEED_ENCODINGS[feed], header_names=FEED_HEADERS[feed])

    feeds = Feeds(*(read(feed) for feed in FEED_NAMES))
    fit_shuffles(spark, [dirs[feed] for feed in FEED_NAMES])
    return feeds


def text_for_csv(df: DataFrame, charset: str = "utf-8") -> DataFrame:
    """Columns that CSV cannot hold as they are, as text: timestamps in
    microsecond ISO form.  Text that ``charset`` lacks a character for stops
    the write."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.date_format(F.col(f.name), TIMESTAMP_TEXT).alias(f.name))
        elif isinstance(f.dataType, T.StringType) and charset.lower() not in ("utf-8", "utf8"):
            cols.append(F.decode(F.encode(F.col(f.name), charset), charset).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_report_csv(
    df: DataFrame,
    path: str,
    encoding: str = "cp1251",
    sep: str = ";",
    order: Sequence[Column] = (),
    single_file: bool = True,
    drop: Sequence[str] = (),
    compression: str | None = None,
) -> int:
    """Writes ``df`` as headed CSV, replacing what was at ``path``.

    With ``single_file`` the rows go to one part file, sorted by ``order``
    inside it: meant for reports whose size is bounded by their keys (days,
    weeks, products).  Otherwise each partition writes its own part file in
    sorted order, for the large fact export and detail report.  Columns in
    ``drop`` may be used in ``order`` but are not written.  ``compression`` is
    that of the files, such as ``gzip``.  Returns the number of rows written,
    counted while writing.
    """
    spark = df.sparkSession
    charset = allow_charset(spark, encoding)
    out = text_for_csv(df, charset)
    if single_file:
        out = out.coalesce(1)
        if order:
            out = out.sortWithinPartitions(*order)
    elif order:
        out = out.orderBy(*order)
    if drop:
        out = out.drop(*drop)
    seen = Observation()
    out = out.observe(seen, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").options(**csv_options(sep, charset)).option("nullValue", "").csv(path, compression=compression)
    return int(seen.get["rows"])


def read_text_lines(spark: SparkSession, path: str, encoding: str = "cp1251") -> DataFrame:
    """The data lines of the CSV part files at ``path``, decoded.

    Columns: ``file``, ``line_no`` (from 1 after the header line of each
    file) and ``line`` without its line ending.  Each file is decoded whole;
    meant for report files, whose size is bounded.
    """
    charset = allow_charset(spark, encoding)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
    text = files.select(F.col("path").alias("file"), F.decode("content", charset).alias("text"))
    lines = text.select("file", F.posexplode(F.split(F.regexp_replace("text", r"\r?\n$", ""), r"\r?\n")).alias("pos", "line"))
    return lines.filter(F.col("pos") > 0).select("file", F.col("pos").cast("bigint").alias("line_no"), "line")
