"""Words of many texts as one array, for operators that work on Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Bytes of text that are worked on at once; a longer text is worked on alone.
PART = 4 << 20


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of bounded size by the bytes in ``column``, texts or lists of numbers."""
    for batch in batches:
        listed = pa.types.is_list(batch[column].type)
        lengths = pc.multiply(pc.list_value_length(batch[column]), 8) if listed else pc.binary_length(batch[column])
        sizes = np.cumsum(pc.fill_null(lengths, 0).to_numpy().astype(np.int64))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + PART, side="right")))
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Texts:
    """Some rows, the words of each text, and the hashes of all words end to end."""

    rows: pa.RecordBatch
    words: list[list[str]]
    hashes: np.ndarray
    #: Where the words of each row start in ``hashes``, and where those of the last row end.
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.words)), np.diff(self.bounds))


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Texts]:
    """The words of column ``text``, in parts of bounded size; null texts have none."""
    for rows in in_slices(batches):
        words = [WORDS.findall(text or "") for text in rows["text"].to_pylist()]
        bounds = np.cumsum([0, *map(len, words)])
        hashes = np.fromiter((xxh64_intdigest(w) for each in words for w in each), np.uint64, bounds[-1])
        yield Texts(rows, words, hashes, bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads what differs in any bit of a number over all of its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """One list per row: the next ``counts`` of ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)
