"""Ranks all documents for each of a set of queries by the terms they share.

A term found in few documents weighs more, a term repeated in a document counts
for more with every occurrence, but ever less, and less in long documents.

Documents get Bloom signatures of their terms and of how often they occur.
The signatures of a group of documents are stored bit by bit, one row per bit
for all of them, so the rows of a query's terms show at once which documents
may hold them.  The weights of these terms sum to a score that no document of
the group exceeds.  The documents with the highest such bounds are scored
exactly first; then all whose bound reaches the lowest score found there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kopek.llm.batches import in_slices, lists, mixed
from kopek.llm.text import stored
from kopek.sources.tables import read_table

#: In UTF-8, with A-Z lower-cased: digits, a-z and all characters beyond ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Signatures tell apart whether a term occurs at least so often.
TIMES = (1, 2, 3, 4, 6, 9, 14)
#: Bits for each entry of a signature, at least, and bits set for it.
BITS, HASHES = 12, 4
#: Terms of queries that are searched together.
TOGETHER = 10_000


def _terms(text: str | None) -> np.ndarray:
    """The hash of every term of ``text``."""
    found = TERM.findall((text or "").encode().lower())
    return np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))


def _bits(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits of a signature that stand for terms found ``TIMES[level]`` times."""
    keys = mixed(terms + np.uint64(level))
    step = (keys >> np.uint64(32)) | np.uint64(1)
    places = (keys & np.uint64(0xFFFFFFFF))[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)
    return (places % np.uint64(width)).astype(np.int64)


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of some documents and how many of these hold each."""
    for rows in in_slices(batches):
        distinct = [np.unique(_terms(text)) for text in rows["text"].to_pylist()]
        terms, docs = np.unique(np.concatenate(distinct), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(docs)], ["term", "docs"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each query and how often they occur in it."""
    for rows in in_slices(batches):
        found = [np.unique(_terms(text), return_counts=True) for text in rows["text"].to_pylist()]
        sizes = np.array([len(terms) for terms, _ in found])
        yield pa.RecordBatch.from_arrays(
            [rows["item"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
             pa.array(np.concatenate([terms for terms, _ in found]).view(np.int64)),
             pa.array(np.concatenate([times for _, times in found]))],
            ["item", "term", "times"],
        )


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents with about as many entries, and the bits of their signatures."""
    for rows in in_slices(batches):
        texts = [_terms(text) for text in rows["text"].to_pylist()]
        entries = []
        for terms in texts:
            terms, times = np.unique(terms, return_counts=True)
            entries.append([terms[times >= least] for least in TIMES])
        lengths = np.array([len(terms) for terms in texts])
        widths = np.array([BITS << int(sum(map(len, levels))).bit_length() for levels in entries])
        ids = rows["id"].to_numpy()
        groups = [np.flatnonzero((widths == width) & (lengths > 0)) for width in np.unique(widths[lengths > 0])]
        signatures = []
        for group in groups:
            bits = np.zeros((widths[group[0]], len(group)), dtype=bool)
            for column, doc in enumerate(group):
                for level, terms in enumerate(entries[doc]):
                    bits[_bits(terms, level, len(bits)), column] = True
            signatures.append(np.packbits(bits, axis=1).tobytes())
        order, sizes = np.concatenate([lengths[:0], *groups]), np.array([len(group) for group in groups], dtype=int)
        yield pa.RecordBatch.from_arrays(
            [lists(pa.array(ids[order]), sizes), lists(pa.array(lengths[order]), sizes), pa.array(signatures, pa.binary())],
            ["ids", "lengths", "bits"],
        )


@dataclass
class Queries:
    """Some queries, their terms, and what the score needs to know of all documents."""

    items: list
    #: The distinct terms of all queries, sorted, and per entry of a query its item, term and weight.
    terms: np.ndarray
    entries: tuple[np.ndarray, np.ndarray, np.ndarray]
    n_docs: int
    n_terms: int

    def weights(self, kind: type) -> np.ndarray:
        """The weight of each term (column) in each query (row)."""
        weights = np.zeros((len(self.items), len(self.terms)), dtype=kind)
        item, term, weight = self.entries
        weights[item, term] = weight
        return weights

    def gain(self, times: np.ndarray | int, lengths: np.ndarray | int) -> np.ndarray:
        """What a term found ``times`` times adds, per weight."""
        norm = 25 + 75 * lengths * self.n_docs // self.n_terms
        return 1_000_000_000 * times // (1000 * times + 8 * norm)


def _bounds(queries: Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of documents, and the scores that they don't exceed per query."""
    weights = queries.weights(np.float64)
    for batch in batches:
        for row in range(len(batch)):
            ids, lengths = (batch[c][row].values.to_numpy() for c in ("ids", "lengths"))
            packed = np.frombuffer(batch["bits"][row].as_buffer(), dtype=np.uint8).reshape(-1, (len(ids) + 7) // 8)
            bounds, before = np.zeros((len(queries.items), len(ids))), 0
            here, present = np.arange(len(queries.terms)), np.uint8(255)
            for level, after in enumerate([*TIMES[1:], None]):
                found = packed[_bits(queries.terms[here], level, len(packed))]
                present = present & np.bitwise_and.reduce(found, axis=1)
                some = present.any(axis=1)
                here, present = here[some], present[some]
                if not len(here):
                    break
                # Without a next level, as much as any number of occurrences can add.
                gain = queries.gain(after - 1, lengths) if after else np.full(len(ids), 1_000_000)
                held = np.unpackbits(present, axis=1, count=len(ids)).astype(np.float64)
                bounds += (weights[:, here] @ held) * (gain - before)
                before = gain
            yield ids, bounds


def _rows(queries: Queries, kind: pa.DataType, item: np.ndarray, ids: np.ndarray, value: np.ndarray, name: str):
    return pa.RecordBatch.from_arrays(
        [pa.array(queries.items, kind).take(pa.array(item)), pa.array(item), pa.array(ids), pa.array(value.astype(np.int64))],
        ["item", "query", "id", name],
    )


def _most_promising(queries: Queries, top: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of all documents in a task, the ``top`` with the highest bounds per query."""
        best = np.zeros((len(queries.items), 0))
        best_ids = np.zeros(best.shape, dtype=np.int64)
        for ids, bounds in _bounds(queries, batches):
            best = np.hstack([best, bounds])
            best_ids = np.hstack([best_ids, np.broadcast_to(ids, bounds.shape)])
            if best.shape[1] > top:
                places = np.argpartition(-best, top - 1, axis=1)[:, :top]
                best, best_ids = (np.take_along_axis(x, places, axis=1) for x in (best, best_ids))
        query, place = np.nonzero(best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(best_ids[query, place]), pa.array(best[query, place].astype(np.int64))],
            ["query", "id", "bound"],
        )

    return find


def _not_excluded(queries: Queries, least: np.ndarray):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All documents whose bound reaches the ``least`` score of interest."""
        for ids, bounds in _bounds(queries, batches):
            query, place = np.nonzero(bounds >= least[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids[place])], ["query", "id"])

    return find


def _scorer(queries: Queries):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The exact scores of each document for the queries given with it."""
        weights = queries.weights(np.int64)
        for batch in batches:
            found = []
            for row in range(len(batch)):
                terms, asked = _terms(batch["text"][row].as_py()), batch["queries"][row].values.to_numpy()
                place = np.searchsorted(queries.terms, terms).clip(max=len(queries.terms) - 1)
                times = np.bincount(place[queries.terms[place] == terms], minlength=len(queries.terms))
                held = np.flatnonzero(times)
                found.append((asked, weights[np.ix_(asked, held)] @ queries.gain(times[held], len(terms))))
            sizes = [len(asked) for asked, _ in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([asked for asked, _ in found])),
                 batch["id"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                 pa.array(np.concatenate([scores for _, scores in found]))],
                ["query", "id", "score"],
            )

    return score


def _search(docs: DataFrame, index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """Columns ``query``, ``id``, ``score`` and ``rank``: the best documents of each query."""

    def scored(candidates: DataFrame) -> DataFrame:
        # Written first, so that its measured size decides whether it is broadcast.
        candidates = candidates.groupBy("id").agg(F.collect_set("query").alias("queries"))
        candidates = stored(docs.sparkSession, candidates, "search_candidates")
        return docs.join(candidates, "id").mapInArrow(_scorer(queries), "query long, id long, score long")

    def best(rows: DataFrame, *order) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
        return rows.withColumn("rank", rank).where(F.col("rank") <= top)

    promising = index.mapInArrow(_most_promising(queries, top), "query long, id long, bound long")
    first = scored(best(promising, F.desc("bound"), "id"))
    reached = first.where("score > 0").groupBy("query").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    least = np.ones(len(queries.items))
    for row in reached.where(F.col("n") >= top).collect():
        least[row["query"]] = row["least"]
    others = index.mapInArrow(_not_excluded(queries, least), "query long, id long")
    return best(scored(others).where("score > 0"), F.desc("score"), "id")


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    top: int = 10,
) -> DataFrame:
    """Columns ``item_col``, ``rank``, ``id_col`` and ``score``: the ``top`` documents of each query.

    Ranks count from 1; of equal scores, the smallest id comes first.  Only
    documents with a score above 0 are ranked.  Null and empty texts have no
    terms.  Rows with a null id or item are left out.  Documents that repeat
    an id are ranked each; queries that repeat an item are one query with the
    terms of all their different texts.  ``id_col`` is an integer column.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    index = stored(spark, docs.mapInArrow(_signed, "ids array<long>, lengths array<long>, bits binary"), "search_index")
    n_docs, n_terms = index.agg(
        F.coalesce(F.sum(F.size("ids")), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0)),
    ).first()

    asked = queries.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    kind = asked.schema["item"].dataType.simpleString()
    asked = asked.distinct().mapInArrow(_counted, f"item {kind}, term long, times long")
    asked = stored(spark, asked.groupBy("item", "term").agg(F.sum("times").alias("times")), "search_queries")
    held = docs.mapInArrow(_held, "term long, docs long").join(asked.select("term").distinct(), "term")
    held = held.groupBy("term").agg(F.sum("docs").alias("docs"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (2 * F.col("docs") + 1))).cast("long")
    parts = max(1, -(-asked.count() // TOGETHER))
    weighed = stored(
        spark,
        asked.join(held, "term").select(
            "item", "term", (F.col("times") * weight).alias("weight"), F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part")
        ),
        "search_weights",
    )
    ranked = None
    for part in range(parts):
        rows = weighed.where(F.col("part") == part).select("item", "term", "weight").toPandas()
        items = sorted(rows["item"].unique().tolist())
        terms, place = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
        item = np.searchsorted(np.array(items), rows["item"].to_numpy()) if items else place
        some = Queries(items, terms, (item, place, rows["weight"].to_numpy()), n_docs, n_terms)
        named = spark.createDataFrame(list(enumerate(items)), f"query long, item {kind}")
        found = _search(docs, index, some, top).join(F.broadcast(named), "query") if items else None
        ranked = found if ranked is None else ranked if found is None else ranked.union(found)
    if ranked is None:
        ranked = spark.createDataFrame([], f"query long, id long, score long, rank int, item {kind}")
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per benchmark item: the documents that share most with it."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
