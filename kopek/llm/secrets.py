"""Finds credentials in texts and tells live ones from copied examples.

Fixed patterns find assignments, access keys and hexadecimal keys.  Beside
these, every long mixed string is a candidate.  All of them are hashed and
their distinct owners and repositories counted over the corpus: a string that
many owners hold is an example that was copied around, a string that few hold
looks like a credential in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.text import apart_from, count_kind, of_kind, span_text, stored, with_spans
from kopek.sources.tables import read_table

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"[0-9a-f]{32,}+",
    # A whole run of 20 or more characters that holds a digit, a lower and an upper case letter.
    "mixed": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])"
    r"[A-Za-z0-9+/_-]{20,}+",
}
KINDS = ("assign", "access", "hex")


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repo_cols: tuple[str, ...] = ("source", "lang"),
    max_owners: int = 2,
    max_repos: int = 3,
) -> DataFrame:
    """Columns ``id_col``, ``base``, ``live`` and ``spans``.

    ``base`` holds the spans of the fixed patterns by start and kind,
    ``spans`` also the mixed strings (kind ``mixed``) that look live: at most
    ``max_owners`` owners and ``max_repos`` repositories hold them.  ``live``
    counts the spans of either sort whose secret looks live.  A null text is
    empty; null owners are one owner.  Rows with a null id have base spans
    and no others.  Rows that repeat an id share what is found in them.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.xxhash64(*repo_cols).alias("repo"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    found = with_spans(texts, "text", PATTERNS)
    value = lambda s: F.regexp_extract(s["match"], ASSIGN, 1)
    found = found.select(
        "id", "owner", "repo",
        F.concat(
            of_kind("assign", F.filter("assign", lambda s: F.length(value(s)) >= 8)),
            of_kind("access", F.filter("access", lambda s: F.length(s["match"]) >= 16)),
            of_kind("hex", F.col("hex")),
        ).alias("base"),
        "mixed",
    )
    rank = lambda s: F.when(s["kind"] == "assign", 0).when(s["kind"] == "access", 1).when(s["kind"] == "hex", 2).otherwise(3)
    by_start = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s.alias("span")))),
        lambda s: s["span"],
    )
    found = stored(
        docs.sparkSession,
        found.select("id", "owner", "repo", by_start(F.col("base")).alias("base"),
                     of_kind("mixed", apart_from(F.col("mixed"), F.col("base"))).alias("mixed")),
        "secrets",
    )
    secret = F.when(F.col("span.kind") == "assign", F.regexp_extract("span.match", ASSIGN, 1)).otherwise(F.col("span.match"))
    candidates = (
        found.where("id is not null")
        .select("id", "owner", "repo", F.explode(F.concat("base", "mixed")).alias("span"))
        .select("id", "owner", "repo", "span", F.xxhash64(secret).alias("secret"))
    )
    repos = candidates.groupBy("secret", "owner", "repo").agg(F.lit(1).alias("one"))
    owners = repos.groupBy("secret", "owner").agg(F.count("*").alias("repos"))
    live = (
        owners.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repos").alias("repos"))
        .where((F.col("owners") <= max_owners) & (F.col("repos") <= max_repos))
        .select("secret")
    )
    live_spans = candidates.join(live, "secret").groupBy("id").agg(F.collect_set("span").alias("live"))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,match:string>>)")
    live_here = F.coalesce("live", none)
    return found.join(live_spans, "id", "left").select(
        F.col("id").alias(id_col),
        "base",
        F.size(live_here).cast("long").alias("live"),
        by_start(F.concat("base", F.filter(live_here, lambda s: s["kind"] == "mixed"))).alias("spans"),
    )


def scanned_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts and places of the secrets found in its text."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
        F.col("live").alias("n_live"),
    )
