"""Repeats and drops documents so that their sources meet target weights.

Each document is repeated as often as a Poisson draw says whose mean is its
source's repetition rate.  The draw is inverted from a hash of the document,
so the mix is the same on every run and however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.text import stored
from kopek.sources.tables import read_table

#: Larger means are drawn as a sum, as exp(-mean) must not vanish.
MOST = 500.0


def _uniform(*keys: Column) -> Column:
    """A number between 0 and 1, both excluded, from a hash of ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)


def poisson(mean: Column, *keys: Column) -> Column:
    """A Poisson draw with ``mean``, decided by ``keys``."""
    draws = F.ceil(F.greatest(mean / MOST, F.lit(1.0))).cast("int")
    part = mean / draws

    def draw(number: Column) -> Column:
        sought = _uniform(number, *keys)
        none = F.struct(F.exp(-part).alias("p"), F.exp(-part).alias("below"), F.lit(0).alias("count"))
        return F.aggregate(
            F.sequence(F.lit(1), F.ceil(part + 12 * F.sqrt(part) + 20).cast("int")),
            none,
            lambda at, k: F.struct(
                (at["p"] * part / k).alias("p"),
                (at["below"] + at["p"] * part / k).alias("below"),
                (at["count"] + (at["below"] < sought).cast("int")).alias("count"),
            ),
        )["count"]

    return F.aggregate(F.transform(F.sequence(F.lit(1), draws), draw), F.lit(0), lambda total, n: total + n)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    exponent: float = 0.5,
    size: float = 1.0,
    seed: int = 1,
) -> DataFrame:
    """The columns of ``docs`` and ``copy``, counted from 1, in random order.

    ``weights`` has one row per source with columns ``source`` and ``weight``;
    sources without one are left out.  Without ``weights``, a source weighs
    its number of documents to the power ``exponent``, which lifts small
    sources.  The mix has about ``size`` times as many documents as the input.
    Rows with a null source are a source of their own.  Rows that agree in id
    and text are repeated equally often.  A column ``copy`` of ``docs`` is
    replaced.
    """
    spark = docs.sparkSession
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(exponent)))
    else:
        weighed = sizes.join(weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named")))
    # Written first, so that its measured size decides whether it is broadcast.
    weighed = stored(spark, weighed.select("source", "n", "weight"), "source_mix")
    total = weighed.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    scale = size * (total.n or 0) / (total.weight or 1.0)
    rates = weighed.select("source", (F.col("weight") * F.lit(scale) / F.col("n")).alias("rate"))
    # The input's columns travel in one struct, so that none clashes with those made here.
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "copy")).alias("row"))
    key = (F.col("row")[id_col], F.col("row")[text_col])
    repeated = (
        rows.join(rates, F.col("row")[source_col].eqNullSafe(F.col("source")))
        .withColumn("times", poisson(F.col("rate"), F.lit(seed), *key)).where("times > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select("row", "copy", F.xxhash64(F.lit(seed + 1), key[0], F.col("copy"), key[1]).alias("order"))
    )
    return repeated.repartition("order").sortWithinPartitions("order").select("row.*", "copy")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, small sources lifted, in random order."""
    return mix_sources(read_table(spark, folder, "documents"))
