"""Removes passages that an earlier document holds, word for word.

Seed and extend: of all short word groups within a passage, the one with the
smallest hash is its anchor, so equal passages have equal anchors.  Anchors
that only one document holds are sorted out first.  From the others the match
is extended in both directions over every passage that has the anchor, and
overlapping passages merge to the longest repeats.

Documents are never compared pair by pair.  Each part of a batch sends an
anchor or passage on for its smallest document alone; its other holders there
are known to repeat it.  So a passage that a third of all documents hold is a
few rows where it meets those of other parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kopek.llm.batches import Texts, in_parts, mixed
from kopek.sources.tables import read_table

#: Words of an anchor.
ANCHOR = 5


def _groups(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` words in a row."""
    total = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for i, factor in enumerate(mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
        total += hashes[i : i + len(total)] * factor
    return mixed(total)


def _passages(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where passages start, and their hashes."""
    left = np.repeat(texts.bounds[1:], np.diff(texts.bounds)) - np.arange(len(texts.hashes))
    starts = np.flatnonzero(left >= length)
    return starts, _groups(texts.hashes, length)[starts]


def _anchors(texts: Texts, starts: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash of a word group within each passage."""
    groups = _groups(texts.hashes, min(ANCHOR, length))
    least = groups[: max(0, len(texts.hashes) - length + 1)].copy()
    for i in range(1, length - min(ANCHOR, length) + 1):
        np.minimum(least, groups[i : i + len(least)], out=least)
    return least[starts]


def _holders(ids: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place for each key and id; is the id the key's smallest; are there others."""
    order = np.lexsort((ids, *keys))
    new_key = np.ones(len(order), dtype=bool)
    new_key[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    new_id = new_key.copy()
    new_id[1:] |= ids[order][1:] != ids[order][:-1]
    order, first = order[new_id], new_key[new_id]
    key = np.cumsum(first) - 1
    return order, first, np.bincount(key)[key] > 1


def _listed(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The rows and values of all list elements."""
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    return np.repeat(np.arange(len(column)), counts), column.flatten().to_numpy().view(np.uint64)


def _ids(texts: Texts) -> np.ndarray:
    return pc.fill_null(texts.rows["id"], 0).to_numpy()


def _anchor_finder(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors and their holders; ``lone`` is 0 in the rows that meet those of other parts."""
        for texts in in_parts(batches):
            starts = _passages(texts, length)[0]
            anchors, ids = _anchors(texts, starts, length), _ids(texts)[texts.owners[starts]]
            at, first, shared = _holders(ids, anchors)
            lone = np.where(first, 0, np.arange(1, len(at) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[at].view(np.int64)), pa.array(lone), pa.array(ids[at]), pa.array(shared)],
                ["anchor", "lone", "id", "shared"],
            )

    return find


def _passage_finder(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The passages with shared anchors and their holders."""
        for texts in in_parts(batches):
            starts, passages = _passages(texts, length)
            anchors = _anchors(texts, starts, length)
            named = pc.is_valid(texts.rows["id"]).to_numpy(zero_copy_only=False)[texts.owners[starts]]
            shared = named & np.isin(anchors, _listed(texts.rows["anchors"])[1])
            anchors, passages, ids = anchors[shared], passages[shared], _ids(texts)[texts.owners[starts[shared]]]
            at, first, _ = _holders(ids, passages, anchors)
            # Certain repeats need to meet no other row, so they are dealt out evenly.
            dealt = np.where(first, anchors[at], mixed(passages[at] ^ mixed(ids[at].view(np.uint64))))
            # Half of an anchor's bits still keep passages with equal hashes apart.
            dealt = dealt.astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(dealt), pa.array(passages[at].view(np.int64)), pa.array(ids[at]), pa.array(~first)],
                ["anchor", "passage", "id", "repeated"],
            )

    return find


def _remover(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words outside of each document's repeated passages."""
        for texts in in_parts(batches):
            starts, passages = _passages(texts, length)
            owners, repeated = _listed(texts.rows["repeated"])
            key = lambda rows, values: mixed(values ^ mixed(rows.astype(np.uint64)))
            starts = starts[np.isin(key(texts.owners[starts], passages), key(owners, repeated))]
            edges = np.zeros(len(texts.hashes) + 1, dtype=np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
            gone = np.cumsum(edges)[:-1] > 0
            left = [
                " ".join(w for w, lost in zip(words, gone[a:b].tolist()) if not lost)
                for words, a, b in zip(texts.words, texts.bounds, texts.bounds[1:])
            ]
            removed = np.bincount(texts.owners[gone], minlength=len(left))
            yield pa.RecordBatch.from_arrays(
                [texts.rows["row"], pa.array(left, pa.string()), pa.array(np.diff(texts.bounds)), pa.array(removed)],
                ["row", "text", "n_words", "n_removed"],
            )

    return remove


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13
) -> DataFrame:
    """The rows of ``docs`` with the words left, ``n_words`` and ``n_removed``.

    A word goes if it lies in ``length`` words in a row that also stand in a
    document with a smaller id.  The words left are joined by single spaces.
    Null texts have no words.  Rows with a null id keep all words and count
    for no other row.  Rows that repeat an id are one document.  ``id_col`` is
    an integer column.  Columns ``n_words`` and ``n_removed`` are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    # Both joins below read these columns, dealt by id once.
    names = {c: "text" if c == text_col else "id" if c == id_col else f"c{i}" for i, c in enumerate(own)}
    rows = docs.select(*(F.col(f"`{c}`").alias(names[c]) for c in own)).withColumn("id", F.col("id").cast("long"))
    anchors = rows.where("id is not null").select("id", "text").mapInArrow(
        _anchor_finder(length), "anchor long, lone long, id long, shared boolean"
    )
    holders = F.count("*").over(Window.partitionBy("anchor", "lone"))
    shared = (
        anchors.withColumn("holders", holders).where("shared or holders > 1")
        .groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    )
    passages = rows.join(shared.hint("merge"), "id", "left").select("id", "text", "anchors").mapInArrow(
        _passage_finder(length), "anchor int, passage long, id long, repeated boolean"
    )
    smallest = F.min("id").over(Window.partitionBy("anchor", "passage"))
    repeated = (
        passages.withColumn("smallest", smallest).where("repeated or smallest < id")
        .groupBy("id").agg(F.collect_set("passage").alias("repeated"))
    )
    row = F.struct(*(F.col(names[c]) for c in own if c != text_col)).alias("row")
    joined = rows.join(repeated.hint("merge"), "id", "left").select(row, "text", "repeated")
    schema = StructType([
        StructField("row", joined.schema["row"].dataType), StructField("text", StringType()),
        StructField("n_words", LongType()), StructField("n_removed", LongType()),
    ])
    left = joined.mapInArrow(_remover(length), schema)
    return left.select(
        *(F.col("text").alias(c) if c == text_col else F.col("row")[names[c]].alias(c) for c in own), "n_words", "n_removed"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those removed, and a digest of the words left."""
    left = drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
