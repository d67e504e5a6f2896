"""Column expressions on whole texts that the operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.session import work_dir

#: Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

SPAN = "struct<start:int,end:int,match:string>"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    """The words of ``text``; null and blank texts have none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def lines(text: Column) -> Column:
    """The lines of ``text``; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _located(text: Column, pattern: str, found: Column) -> Column:
    """Places the matches: between two of them lies what ``split`` returns."""
    pieces = F.zip_with(
        found,
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
        lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap")),
    )
    start = lambda at, piece: at["at"] + piece["gap"]
    end = lambda at, piece: start(at, piece) + F.length(piece["match"])
    placed = F.aggregate(
        pieces,
        F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{SPAN}>)").alias("spans")),
        lambda at, piece: F.struct(
            end(at, piece).alias("at"),
            F.concat(
                at["spans"],
                F.array(F.struct(start(at, piece).alias("start"), end(at, piece).alias("end"), piece["match"])),
            ).alias("spans"),
        ),
    )
    return F.when(F.size(found) > 0, placed["spans"]).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def with_spans(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Adds per pattern an array of its matches in ``text``, left to right.

    Each match has its start and end in code points (end exclusive) and its
    text.  ``text`` must not be null.
    """
    found = df.withColumns(
        {f"_{name}": F.regexp_extract_all(F.col(text), F.lit(p), F.lit(0)) for name, p in patterns.items()}
    )
    placed = found.withColumns({name: _located(F.col(text), p, F.col(f"_{name}")) for name, p in patterns.items()})
    return placed.drop(*(f"_{name}" for name in patterns))


def of_kind(kind: str, spans: Column) -> Column:
    """The spans with their kind in front of them."""
    return F.transform(
        spans,
        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                           s["match"].alias("match")),
    )


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``."""
    return F.filter(
        spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    )


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def hash128(value: Column) -> Sequence[Column]:
    """Two independent 64-bit hashes, for keys that must not collide."""
    return F.xxhash64(value), F.xxhash64(F.lit(1), value)


def bit_of(key: Column, bits: int) -> tuple[Column, Column]:
    """The word of a bitmap of 2 to the power of ``bits`` that ``key`` falls in, and its bit there."""
    one = F.lit(1).cast("long")
    return (
        F.shiftrightunsigned(key, 64 - bits + 6).cast("int"),
        F.call_function("shiftleft", one, key.bitwiseAND(F.lit(63)).cast("int")),
    )


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    path = work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
