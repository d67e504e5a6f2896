"""Removes lines that many documents share.

Lines are normalised, hashed and counted over the whole corpus.  A line found
in ``min_docs`` documents or more stays only in the document with the largest
id that holds it.  The hashes travel, not the lines; the texts move once, to
meet the positions they lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.text import SPACES, ascii_lower, hash128, lines
from kopek.sources.tables import read_table


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 20, min_docs: int = 3
) -> DataFrame:
    """The rows of ``docs`` with the text left, ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line.  Rows with a null id keep all
    their lines and count for no line.  Rows that repeat an id are one
    document.  Columns ``n_lines`` and ``n_dropped`` of ``docs`` are replaced.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    key = ascii_lower(F.btrim("line", F.lit(SPACES)))
    placed = (
        texts.where("id is not null")
        .select("id", F.posexplode(lines(F.col("text"))).alias("at", "line"))
        .select("id", "at", key.alias("key"))
        .where(F.length("key") >= min_length)
        .select("id", "at", *(h.alias(f"h{i}") for i, h in enumerate(hash128(F.col("key")))))
    )
    shared = (
        placed.select("id", "h0", "h1").distinct()
        .groupBy("h0", "h1").agg(F.count("*").alias("n"), F.max("id").alias("holder"))
        .where(F.col("n") >= min_docs)
    )
    dropped = (
        placed.join(shared, ["h0", "h1"]).where("id <> holder")
        .groupBy("id").agg(F.collect_set("at").alias("dropped"))
    )
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*(c for c in own if c != text_col)).alias("row")
    )
    split = rows.join(dropped, "id", "left").withColumn("lines", lines(F.col("text")))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    left = F.array_join(F.transform(F.array_except(places, "dropped"), lambda at: F.get("lines", at)), "\n")
    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(left)
    return split.select(
        *(kept.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in own),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped, and a digest of the text left."""
    kept = drop_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
