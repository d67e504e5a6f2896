"""Finds stretches of a text that repeat a few words again and again.

Recompression turns the words of a text into a run-length grammar: level by
level, equal neighbours become one symbol with a count, then neighbouring
symbols become pairs wherever they stand.  Two places agree as far as their
symbols do, so the grammar tells in a few steps, whatever the length, how many
words they have in common.

A stretch of period ``q`` and four times its length holds a place on a grid of
step ``3 * q`` whose word returns ``q`` words later.  Only these places are
extended in both directions, about ``n * log(n) / 3`` of them for all periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopek.llm.batches import in_parts, lists, mixed

#: Places of the grid that are looked at together.
PLACES = 1 << 21
#: A stretch repeats its period this often at least, and has so many words.
TIMES, LEAST = 4, 6


class Grammar:
    """The levels of a recompressed sequence of symbols, none of them twice at its end."""

    def __init__(self, symbols: np.ndarray, least: int):
        """Compresses until at most ``least`` symbols are left."""
        #: Per level: symbols, equal ones from each place on, the first place below, the place above or -1.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]] = []
        below = None
        while True:
            starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            counts = np.diff(np.append(starts, len(symbols)))
            left = np.repeat(starts + counts, counts) - np.arange(len(symbols))
            above = np.full(len(symbols), -1)
            self.levels.append((symbols, left, below, above))
            if len(symbols) <= least:
                break
            blocks = np.where(counts > 1, mixed(symbols[starts] + mixed(counts.astype(np.uint64))), symbols[starts])
            side = (mixed(blocks + np.uint64(len(self.levels))) >> np.uint64(63)).astype(bool)
            paired = np.append(~side[:-1] & side[1:], False)
            heads = np.flatnonzero(~np.append(False, paired[:-1]))
            second = blocks[np.minimum(heads + 1, len(blocks) - 1)]
            symbols = np.where(paired[heads], mixed(blocks[heads] * np.uint64(3) + mixed(second)), blocks[heads])
            below = starts[heads]
            above[below] = np.arange(len(heads))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from the places ``a`` on agree with those from ``b`` on; ``a < b``."""
        start, fallen = a, []
        query = np.arange(len(a))
        # Upwards, until the symbols of a level differ.
        for level, (symbols, left, _, above) in enumerate(self.levels):
            risen = [(query[:0],) * 3]
            while len(query):
                up = (above[a] >= 0) & (above[b] >= 0)
                risen.append((query[up], above[a[up]], above[b[up]]))
                query, a, b = query[~up], a[~up], b[~up]
                same = symbols[a] == symbols[b]
                fallen.append((level, query[~same], a[~same], b[~same]))
                query, a, b = query[same], a[same], b[same]
                step = np.minimum(left[a], left[b])
                a, b = a + step, b + step
            query, a, b = (np.concatenate(x) for x in zip(*risen))
        # Downwards, to the first word that differs.
        query = a = b = np.zeros(0, dtype=np.int64)
        for level in reversed(range(len(self.levels))):
            symbols, left, below, _ = self.levels[level]
            here = [(query, a, b), *(x[1:] for x in fallen if x[0] == level)]
            query, a, b = (np.concatenate(x) for x in zip(*here))
            moving = np.flatnonzero(symbols[a] == symbols[b])
            while len(moving):
                step = np.minimum(left[a[moving]], left[b[moving]])
                a[moving] += step
                b[moving] += step
                moving = moving[symbols[a[moving]] == symbols[b[moving]]]
            if level:
                a, b = below[a], below[b]
        found = np.empty(len(start), dtype=np.int64)
        found[query] = a
        return found - start


def _grid(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the grid whose symbol returns after a period, and these periods."""
    sizes = np.diff(bounds)
    most = sizes // TIMES
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = (TIMES - 1) * period
    counts = (sizes[text] - 1 - period) // step + 1
    ends = np.cumsum(counts)
    places, periods = [], []
    start = 0
    while start < len(text):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PLACES)))
        part = counts[start:end]
        nth = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part)
        place = np.repeat(bounds[text[start:end]], part) + nth * np.repeat(step[start:end], part)
        after = np.repeat(period[start:end], part)
        again = symbols[place] == symbols[place + after]
        places.append(place[again])
        periods.append(after[again])
        start = end
    return np.concatenate([bounds[:0], *places]), np.concatenate([bounds[:0], *periods])


def runs_of(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in each text, by start and period.

    The texts lie end to end in ``symbols``, from one of ``bounds`` to the
    next, and each ends with a symbol that is found nowhere else.
    """
    place, period = _grid(symbols, bounds)
    if not len(place):
        return place, place, period
    last = len(symbols) - 1
    end = place + period + Grammar(symbols, len(bounds)).common(place, place + period)
    # Read backwards, the later place comes first; an end of its own keeps the texts apart there, too.
    backwards = np.append(symbols[last - 1 :: -1], ~symbols[last])
    before = np.maximum(place - 1, 0)
    back = Grammar(backwards, len(bounds)).common(last - 1 - before - period, last - 1 - before)
    start = np.where(place > 0, place - back, place)
    long = end - start >= np.maximum(LEAST, TIMES * period)
    start, end, period = start[long], end[long], period[long]
    # A stretch also has the multiples of its period; the smallest one counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in in_parts(batches):
        # A symbol of its own after each text.
        n = np.diff(texts.bounds)
        bounds = texts.bounds + np.arange(len(texts.bounds))
        symbols = np.empty(bounds[-1], dtype=np.uint64)
        word = np.ones(len(symbols), dtype=bool)
        word[bounds[1:] - 1] = False
        symbols[word] = texts.hashes
        symbols[~word] = mixed(np.arange(len(n), dtype=np.uint64) + np.uint64(1 << 62))
        start, end, period = runs_of(symbols, bounds)
        owner = np.searchsorted(bounds, start, side="right") - 1

        edges = np.zeros(len(symbols) + 1, dtype=np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, end, -1)
        kept = (np.cumsum(edges)[:-1] == 0)[word]
        left = [
            " ".join(w for w, stays in zip(words, kept[a:b].tolist()) if stays)
            for words, a, b in zip(texts.words, texts.bounds, texts.bounds[1:])
        ]
        runs = pa.StructArray.from_arrays(
            [pa.array(start - bounds[owner]), pa.array(end - start), pa.array(period)], ["start", "length", "period"]
        )
        yield pa.RecordBatch.from_arrays(
            [texts.rows["id"], pa.array(n), lists(runs, np.bincount(owner, minlength=len(n))), pa.array(left, pa.string())],
            ["id", "n_words", "runs", "collapsed"],
        )


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, ``n_words``, ``runs`` and ``collapsed``, one row per row.

    A run is a stretch of words in which every word returns ``period`` words
    later, at least four times the period and six words long, that cannot be
    longer; ``period`` is the smallest one.  ``runs`` has the ``start``
    (counted from 0), ``length`` and ``period`` of each in words, by start and
    period.  ``collapsed`` joins by spaces the words that lie in no run after
    its first ``period`` words.  Null and blank texts have no words.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    runs = "array<struct<start:long,length:long,period:long>>"
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _find, f"id {kind}, n_words long, runs {runs}, collapsed string"
    )
    return found.withColumnRenamed("id", id_col)


def run_digests(runs: DataFrame) -> DataFrame:
    """Replaces ``runs`` and ``collapsed`` by the longest run and digests.

    Of equally long runs, that with the smallest start and then period counts.
    """
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), 0)
    rows = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return runs.withColumn("longest", longest).select(
        *(c for c in runs.columns if c not in ("n_words", "runs", "collapsed")),
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(rows, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
