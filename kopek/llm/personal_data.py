"""Finds personal data by fixed patterns and by the words that announce it.

The fixed patterns find e-mail and IP addresses, card and phone numbers.
These are the seeds of a bootstrapped extraction: the word before a string and
the word after it are its lexical patterns, whatever the string looks like.
Patterns and the strings beside them make a graph; rounds of scoring pass trust
from seeds to patterns and from patterns to strings.  A pattern that mostly
stands beside trusted strings discovers the others beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.text import (
    apart_from, count_kind, of_kind, span_text, stored, with_spans,
)
from kopek.sources.tables import read_table

# A run of letters, digits and hyphens with a digit, and how it goes on after a space: with another
# one, or with up to four capitals and another one.
_GROUP = r"(?=[A-Za-z-]*+[0-9])[A-Za-z0-9-]++(?![@_]|\.[A-Za-z0-9])"
_MORE = rf"\x20(?:[A-Z]{{1,4}}\x20)?{_GROUP}"
_BYTE = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PATTERNS = {
    # \G: a match may start where the last one ended; other matches start at the first character of a run.
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Phone and card numbers, so that others can start after them; up to nine groups with spaces between
    # them; a whole run of characters of identifiers that holds an @ or five digits.
    "other": r"\+[0-9][\x20().0-9-]+[0-9]|(?<![A-Za-z0-9@._-])(?:"
             r"[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9]|[A-Za-z@._-])"
             rf"|(?:\([0-9]++\)\x20?{_GROUP}|{_GROUP}{_MORE})(?:{_MORE}){{0,7}}+"
             r"|(?=[A-Za-z0-9._-]*+@|(?:[A-Za-z._-]*+[0-9]){5})[A-Za-z0-9@._-]++)",
}
KINDS = ("email", "ip", "card", "phone")
CUE_WINDOW = 64
LETTERS = r"\p{L}+"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["match"], "[^0-9]", "")


def _seeds() -> Column:
    """The matches that pass the tests of their kind."""
    length = lambda s: F.length(_digits(s))
    return F.concat(
        of_kind("email", F.col("email")),
        of_kind("ip", F.filter("ip", lambda s: s["match"].rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"))),
        of_kind("card", F.filter("card", lambda s: length(s).between(16, 19) & F.call_function("luhn_check", _digits(s)))),
        of_kind("phone", F.filter("phone", lambda s: length(s).between(8, 15))),
    )


def _word_before(text: Column, start: Column) -> Column:
    """The last run of letters before ``start``, at most a window away, else null."""
    before = F.substring(text, F.greatest(start - CUE_WINDOW, F.lit(0)) + 1, F.least(start, F.lit(CUE_WINDOW)))
    return F.get(F.reverse(F.regexp_extract_all(F.lower(before), F.lit(LETTERS), F.lit(0))), 0)


def _word_after(text: Column, end: Column) -> Column:
    """The first run of letters after ``end``, at most a window away, else null."""
    return F.get(F.regexp_extract_all(F.lower(F.substring(text, end + 1, F.lit(CUE_WINDOW))), F.lit(LETTERS), F.lit(0)), 0)


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 3,
    min_confidence: float = 0.5,
    min_strings: int = 3,
) -> DataFrame:
    """Columns ``id_col``, ``base`` and ``discovered``, arrays of spans.

    ``base`` holds the spans of the fixed patterns by kind and start,
    ``discovered`` those of kind ``context``.  A pattern discovers strings if
    its confidence is ``min_confidence`` or more and it stands beside at least
    ``min_strings`` different ones.  Confidence is the trust in the strings
    beside it over all occurrences of its word in the corpus.  A null
    text is empty.  Rows with a null id have base spans only; rows that
    repeat an id share what is discovered in them.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = with_spans(texts, "text", PATTERNS).select("id", "text", _seeds().alias("base"), "other")
    many = F.filter("other", lambda s: s["match"].rlike("@|(?:[^0-9]*+[0-9]){5}"))
    found = found.select("id", "text", "base", of_kind("other", apart_from(many, F.col("base"))).alias("other"))
    with_cue = lambda s: F.struct(
        *(s[c].alias(c) for c in ("kind", "start", "end", "match")),
        F.array(_word_before(F.col("text"), s["start"]), _word_after(F.col("text"), s["end"])).alias("cues"),
    )
    found = stored(
        spark,
        found.select("id", "base", F.transform(F.concat("base", "other"), with_cue).alias("mentions")),
        "personal_data",
    )
    mentions = (
        found.select("id", F.explode("mentions").alias("m"))
        .select("id", "m.*", F.posexplode("m.cues").alias("side", "cue")).where("cue is not null")
        .withColumns({"string": F.xxhash64("match"), "seed": F.col("kind") != "other",
                      "pattern": F.xxhash64("side", "cue"), "cue": F.xxhash64("cue")})
    )
    heard = (
        texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))).alias("word"))
        .select(F.xxhash64("word").alias("cue"))
        .groupBy("cue").agg(F.count("*").alias("heard"))
    )
    links = mentions.groupBy("cue", "pattern", "string").agg(F.count("*").alias("n"), F.max("seed").alias("seed"))
    links = stored(spark, links.join(heard, "cue", "left"), "personal_data_links")

    trust = links.groupBy("string").agg(F.max(F.col("seed").cast("double")).alias("trust"))
    for _ in range(rounds):
        patterns = links.join(trust, "string").groupBy("pattern").agg(
            (F.sum(F.col("n") * F.col("trust")) / F.greatest(F.max("heard"), F.sum("n"))).alias("confidence"),
            F.count("*").alias("strings"),
        ).where(F.col("strings") >= min_strings)
        trust = links.join(patterns, "pattern", "left").groupBy("string").agg(
            F.max(F.when(F.col("seed"), 1.0).otherwise(F.coalesce("confidence", F.lit(0.0)))).alias("trust")
        )
    trusted = patterns.where(F.col("confidence") >= min_confidence).select("pattern")
    discovered = (
        mentions.where("id is not null and not seed").join(trusted, "pattern")
        .groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    placed = F.transform(
        F.coalesce("spans", none),
        lambda s: F.struct(F.lit("context").alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return found.join(discovered, "id", "left").select(
        F.col("id").alias(id_col), "base", placed.alias("discovered")
    )


def scanned_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts and places of the personal data in its text."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    base, more = span_text(F.col("base")), span_text(F.col("discovered"))
    return found.select(
        "doc_id",
        *(count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(base, 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(more, F.lit(""))).alias("spans"),
        F.size("discovered").cast("long").alias("n_discovered"),
    )
