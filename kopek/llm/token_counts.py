"""Counts tokens per section of a text that is encoded once, as a whole.

Sections encoded one by one give other tokens than the text they are part of.
Here every token keeps its place in the text, and is joined to the section
that holds the token's first character.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.sources.tables import read_table

#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space that the pattern's look-ahead can't take in one go; ``re`` also counts the four separators.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: per line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes whole texts, special tokens as ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = tiktoken.Encoding("split", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The tokens of ``text``.

        A long run of white space is encoded on its own.  The pattern cuts it
        off at the same places: before it, and before its last character if
        more text follows.
        """
        tokens, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            tokens += self.split.encode_ordinary(text[start : run.start()])
            tokens += self.whole.encode_ordinary(text[run.start() : end])
            start = end
        return tokens + self.split.encode_ordinary(text[start:])


def line_starts(text: str) -> np.ndarray:
    """Where the lines of ``text`` start; a line ends with its line feed."""
    ends = [0]
    while at := text.find("\n", ends[-1]) + 1:
        ends.append(at)
    return np.array(ends)


def token_starts(text: str, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The character in which each token starts."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    ends = np.cumsum(lengths[tokens])
    starts = ends - lengths[tokens]
    return starts if len(data) == len(text) else (np.cumsum((data & 0xC0) != 0x80) - 1)[starts]


def count_section_tokens(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", sections_col: str | None = None
) -> DataFrame:
    """Columns ``id_col``, ``n_tokens``, ``section_tokens`` and ``outside``.

    ``sections_col`` holds arrays of structs ``start`` and ``end`` in
    characters, end exclusive, sorted and apart; without it every line is a
    section.  A token that crosses a boundary belongs to the section of its
    first character; ``outside`` counts tokens that start in no section.  A
    null text is empty, null sections are none.  Special tokens in a text are
    ordinary text.  ``vocabulary`` is a rank file that the driver reads.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    kind = dict(docs.dtypes)[id_col]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        lengths = np.zeros(max(ranks.value.values()) + 1, dtype=np.int64)
        for token, rank in ranks.value.items():
            lengths[rank] = len(token)
        for batch in batches:
            totals, counts, outside = [], [], []
            for row in range(len(batch)):
                text = batch["text"][row].as_py()
                tokens = np.array(encoder.encode(text), dtype=np.int64)
                at = token_starts(text, tokens, lengths)
                if sections_col is None:
                    starts = line_starts(text)
                    inside = np.ones(len(at), dtype=bool)
                else:
                    spans = batch["sections"][row].as_py() or []
                    starts, ends = (np.array([s[k] for s in spans], dtype=np.int64) for k in ("start", "end"))
                    inside = (at < np.append(-1, ends)[np.searchsorted(starts, at, side="right")])
                section = np.searchsorted(starts, at, side="right") - 1
                totals.append(len(tokens))
                counts.append(np.bincount(section[inside], minlength=len(starts)))
                outside.append(int((~inside).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(totals, pa.int64()), pa.array(counts, pa.list_(pa.int64())),
                 pa.array(outside, pa.int64())],
                [id_col, "n_tokens", "section_tokens", "outside"],
            )

    columns = [F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")]
    if sections_col is not None:
        columns.append(F.col(sections_col).alias("sections"))
    schema = f"`{id_col}` {kind}, n_tokens long, section_tokens array<long>, outside long"
    return docs.select(*columns).mapInArrow(count, schema)


def line_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: its tokens in all and in each line.

    ``vocabulary`` is by default a file in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return count_section_tokens(read_table(spark, folder, "documents"), vocabulary).drop("outside")
