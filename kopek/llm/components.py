"""Connected components by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopek.llm.text import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to the smallest node around it."""
    around = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return around.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``id`` and ``root``, the smallest id of the component.

    ``edges`` has two id columns.  Every id of an edge between two different
    ids is returned once; loops and edges with a null end count for nothing.
    """
    spark = edges.sparkSession
    a, b = (F.col(c) for c in edges.columns)
    state = None
    edges = stored(
        spark, edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "components",
    )
    while True:
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == state:
            break
        state = seen
        edges = stored(spark, _small_star(_large_star(edges).distinct()).distinct(), "components")
    roots = edges.select(F.col("low").alias("id")).distinct()
    return edges.toDF("id", "root").union(roots.select("id", F.col("id").alias("root")))
