"""Finds groups of documents whose word shingles nearly agree.

Documents with equal shingle sets are one class.  Each class gets the minima
of many universal hashes, cut into bands; classes that share a band are
candidates.  Candidates form clusters, and the clusters are cut into blocks of
bounded size.  Every pair of blocks is one task group, where signatures and
then the full sets are compared, and where only the links that connect
something new leave the group.  Connected components join the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.components import connected_components
from kopek.llm.text import ascii_lower, hash128, stored, words
from kopek.sources.tables import read_table

#: At a similarity of 0.8 a pair misses all bands once in 8 million pairs, at 0.85 once in 10 billion.
BANDS, ROWS = 40, 5
#: Six standard deviations of a signature's estimate.
SLACK = 6 * (0.25 / (BANDS * ROWS)) ** 0.5
BLOCK = 256

_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
MIXERS = _random.integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)


def with_shingles(df: DataFrame, size: int, text: str = "text") -> DataFrame:
    """Puts ``shingles``, the distinct hashes of ``size`` words in a row, in the place of ``text``.

    A-Z count as lower case.  A shorter text is one shingle as a whole; a text
    without words has none.
    """
    # The hashes are a column of their own, as a window reads them many times.
    df = df.withColumn("_words", F.transform(words(ascii_lower(F.col(text))), lambda w: F.xxhash64(w)))
    windows = F.transform("_words", lambda x, i: F.xxhash64(x, *(F.get("_words", i + k) for k in range(1, size))))
    count = F.greatest(F.size("_words") - (size - 1), F.least(F.size("_words"), F.lit(1)))
    return df.withColumn("shingles", F.array_distinct(F.slice(windows, F.lit(1), count))).drop(text, "_words")


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of all universal hashes over one document's shingles."""
    least = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    high = (shingles.view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(high), 512):
        np.minimum(least, (high[at:at + 512, None] * FACTORS + OFFSETS).min(axis=0), out=least)
    return least


def _rows(column: pa.Array) -> Iterator[np.ndarray]:
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each row's shingles by the keys of its bands."""
    for batch in batches:
        signatures = np.array([_signature(x) for x in _rows(batch["shingles"])], dtype=np.uint64)
        signatures = signatures.reshape(-1, BANDS, ROWS)
        keys = ((signatures + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None]) * MIXERS).sum(axis=2, dtype=np.uint64)
        keys ^= keys >> np.uint64(29)
        ends = np.arange(0, BANDS * (len(keys) + 1), BANDS, dtype=np.int32)
        bands = pa.ListArray.from_arrays(ends, keys.view(np.int64).ravel())
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("id", "n", "h0", "h1")), bands], ["id", "n", "h0", "h1", "bands"]
        )


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets has in common."""
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = count > 1
    place, owner = (np.cumsum(shared) - 1)[place[keep := shared[place]]], owner[keep]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(place, (at, at + 4096)))
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[owner[part], place[part] - at] = 1
        common += held @ held.T
    return common.astype(np.int64)


def _linker(percent: int):
    def link(group: pa.Table) -> pa.Table:
        """A spanning forest of the links within two blocks."""
        ids = group["id"].to_numpy()
        sets = list(_rows(group["shingles"].combine_chunks()))
        signatures = np.array([_signature(x) for x in sets])
        close = np.array([(signatures == s).mean(axis=1) for s in signatures]) >= percent / 100 - SLACK
        np.fill_diagonal(close, False)
        high, low = [], []
        if close.any():
            common, sizes = _common(sets), np.array([len(x) for x in sets])
            linked = close & (100 * common >= percent * (sizes[:, None] + sizes - common))
            new = np.ones(len(ids), dtype=bool)
            for start in range(len(ids)):
                reached = [start] if new[start] else []
                new[start] = False
                while reached:
                    i = reached.pop()
                    found = np.flatnonzero(linked[i] & new)
                    new[found] = False
                    reached.extend(found)
                    high.extend(ids[found])
                    low.extend([ids[i]] * len(found))
        return pa.table({"a": pa.array(high, pa.int64()), "b": pa.array(low, pa.int64())})

    return link


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Columns ``id_col``, ``n_shingles``, ``component_id``, one row per row.

    Documents are linked if their sets of ``size``-word shingles have at least
    ``percent`` of their union in common; ``component_id`` is the smallest id
    that links lead to.  Null and blank texts have no shingles and no links,
    so they are their own component, as are rows with a null id (component
    null).  ``id_col`` is an integer column; ``percent`` is 80 or more, as the
    bands are made for that.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    counted = with_shingles(texts, size).select(
        "id", F.size("shingles").cast("long").alias("n"),
        *(h.alias(f"h{i}") for i, h in enumerate(hash128(F.sort_array("shingles")))), "shingles",
    )
    sketches = stored(
        spark, counted.mapInArrow(_banded, "id long, n long, h0 long, h1 long, bands array<long>"), "near_duplicates"
    )
    classes = stored(
        spark,
        sketches.where("n > 0 and id is not null").groupBy("h0", "h1", "bands").agg(F.min("id").alias("id")),
        "near_duplicate_classes",
    )
    banded = classes.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(hubs, "band").where("id <> hub").select("id", "hub")
    clusters = connected_components(candidates)

    blocks = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(blocks, "root").select(
        "id", "root", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")
    )
    placed = (
        # Merged at every size, so that the work grows evenly with the corpus.
        with_shingles(texts.join(members.hint("merge"), "id").dropDuplicates(["id"]), size)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "shingles", "root", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"))
    )
    links = placed.groupBy("root", "p", "q").applyInArrow(_linker(percent), "a long, b long")
    groups = connected_components(links)

    named = classes.join(groups, "id", "left").select("h0", "h1", F.coalesce("root", "id").alias("component"))
    found = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.join(named, ["h0", "h1"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), found.alias("component_id")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of near copies and whether it stays."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
