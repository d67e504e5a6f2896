"""Judges URLs by fixed rules and by the reputation of their hosts.

Pages with a known outcome, good or bad, tell about their host.  Hosts with
few such pages borrow from their registered domain, and domains from their
suffix: at every level a beta prior, fitted to how much the groups of that
level differ, is centred on the level above.  A URL is blocked if the share of
bad pages of its host is high beyond doubt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.text import ascii_lower, stored
from kopek.sources.tables import read_table

#: (verdict, host, path): a rule fits its host and all subdomains, below its path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _ruled(host: Column, path: Column, rules: Sequence[tuple[str, str, str]], pick) -> Column:
    """``pick(rule)`` of the longest rule that fits, else null."""
    fits = lambda rule: ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
    longest_first = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    return F.coalesce(*(F.when(fits(rule), F.lit(pick(rule))) for rule in longest_first), F.lit(None).cast("string"))


def page_outcomes(html: Column) -> Column:
    """1 for a page of junk text, 0 for a page of prose, else null.

    Junk has a mark in place of a letter, or a capital, in one of ten
    characters; prose in at most one of forty, and 200 characters at least.
    A page without visible text has no outcome.
    """
    seen = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*+>|&[a-z]+;", "")
    odd = F.try_divide(F.regexp_count(seen, F.lit(r"[#*$%|!\p{Lu}]")), F.length(seen))
    return F.when(odd >= 0.1, 1).when((odd <= 0.025) & (F.length(seen) >= 200), 0)


def _shrunk(groups: DataFrame, key: str, above: str | None) -> DataFrame:
    """Adds ``mean`` and ``strength``, the posterior of each group's bad share.

    ``prior`` is the mean of the level above.  The strength of the prior is
    the one that explains the spread of the groups around it.
    """
    n, bad, prior = F.col("n"), F.col("bad"), F.col("prior")
    spread = groups.agg(
        F.sum(n * F.pow(bad / n - prior, 2)).alias("seen"),
        F.sum(prior * (1 - prior)).alias("chance"),
        F.sum(n * prior * (1 - prior)).alias("most"),
    ).first()
    # With spread V = p(1-p)(1 + (n-1)r)/n per group, r is 1/(strength + 1).
    chance, most = spread.chance or 0.0, spread.most or 0.0
    r = ((spread.seen or 0.0) - chance) / (most - chance) if most > chance else 0.0
    strength = 1 / min(max(r, 0.001), 0.999) - 1
    return groups.withColumns(
        {"mean": (bad + strength * prior) / (n + strength), "strength": n + F.lit(strength)}
    )


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Columns ``host``, ``n``, ``bad``, ``mean`` and ``strength`` (a beta posterior).

    ``outcomes`` has ``host`` and ``bad`` (1, 0 or null for unknown).  The
    registered domain is the last two labels of the host, the suffix the last.
    Hosts without a known outcome are returned with their domain's mean.
    """
    spark = outcomes.sparkSession
    hosts = stored(spark, outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), "url_hosts")
    hosts = hosts.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total.bad or 0) + 1) / ((total.n or 0) + 2)

    def level(key: str, *keys: str) -> DataFrame:
        return hosts.groupBy(key, *keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    # A group without outcomes has no share of its own; n of a tiny part keeps the formulas defined.
    known = lambda df: df.withColumn("n", F.greatest(F.col("n").cast("double"), F.lit(1e-9)))
    suffixes = _shrunk(known(level("suffix")).withColumn("prior", F.lit(overall)), "suffix", None)
    domains = known(level("domain", "suffix")).join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix")
    domains = _shrunk(domains, "domain", "suffix")
    hosts = known(hosts).join(domains.select("domain", F.col("mean").alias("prior")), "domain")
    return _shrunk(hosts, "host", "domain").select("host", F.round("n").cast("long").alias("n"), "bad", "mean", "strength")


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    bad_col: str = "bad",
    rules: Sequence[tuple[str, str, str]] = RULES,
    max_bad: float = 0.5,
    deviations: float = 2.0,
) -> DataFrame:
    """Columns ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share``.

    The longest rule that fits decides.  Other URLs are blocked if the share
    of bad pages of their host lies above ``max_bad`` by ``deviations``
    standard deviations of its posterior.  URLs without ``://``, null ones
    included, have an empty host and path and share the reputation of the
    empty host.
    """
    read = pages.select(
        F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
        F.col(bad_col).alias("bad"),
    )
    read = stored(pages.sparkSession, read, "url_reputation")
    lower = F.col("mean") - deviations * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    hosts = host_reputation(read.select("host", "bad")).select("host", "mean", (lower > max_bad).alias("blocked"))
    host, path = F.col("host"), F.col("path")
    return read.join(hosts, "host").select(
        F.col("id").alias(id_col), "host", "path",
        _ruled(host, path, rules, lambda rule: rule[1] + rule[2]).alias("rule"),
        F.coalesce(_ruled(host, path, rules, lambda rule: rule[0]), F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("bad_share"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the rule that fits and the verdict."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages.select("page_id", "url", page_outcomes(F.col("html")).alias("bad")))
