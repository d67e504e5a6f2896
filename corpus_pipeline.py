"""Makes a training corpus from raw documents, stage by stage.

Every stage reads what the stage before it wrote and passes on the columns of
the documents.  The last stage adds the number of each copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.decontamination import find_contaminated
from kopek.llm.line_dedup import drop_shared_lines
from kopek.llm.near_duplicates import near_duplicate_groups
from kopek.llm.quality_model import score_quality
from kopek.llm.source_mix import mix_sources
from kopek.llm.text import SPACES, stored
from kopek.sources.tables import read_table


def _without(docs: DataFrame, judged: DataFrame, rejected: str) -> DataFrame:
    """``docs`` but for the ids of the ``judged`` rows that are ``rejected``."""
    ids = judged.where(rejected).select("doc_id").distinct()
    return docs.join(ids.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the trusted documents does not find odd."""
    trusted = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return _without(docs, score_quality(docs, trusted), "not kept")


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that others share; emptied ones go."""
    left = drop_shared_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(SPACES)) == "")
    return left.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    return _without(docs, near_duplicate_groups(docs), "doc_id <> component_id")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return _without(docs, find_contaminated(docs, read_table(spark, folder, "benchmark")), "contaminated")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to the weights of their sources, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_common_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), "corpus")
    return docs
