"""What campaign names tell: missing product labels, and misspelt campaigns.

The names of classified campaigns tell which words go with which product, and
the words of every campaign's name vote for a label.  A campaign's own name is
taken out of the counts before it is judged, so the suggestions for classified
campaigns show how far those for the others can be trusted.

Outcomes whose campaign has no spend mostly carry a misspelt name; the closest
name with spend is suggested for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopek import labels
from kopek.functions.text import strip_text
from kopek.operators.facts import build_facts, load_feeds
from kopek.plans.jobs import DateArg, open_run, reporting_facts_of
from kopek.session import work_dir

#: White space of any kind around a name, no-break spaces included.
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
WORD_BREAK = r"[^\p{L}\p{N}]+"
#: How many names the shares of all labels count for in a word's own shares.
SMOOTHING = 0.5
TIE_BREAK = 0.01


def base_name(campaign: Column) -> Column:
    """The name that spellings with outer white space or ``-flayt`` share."""
    trimmed = lambda c: F.regexp_replace(c, OUTER_SPACE, "")
    return trimmed(strip_text(trimmed(campaign), labels.GA_CAMPAIGN_SUFFIX))


def campaign_labels(rows: DataFrame) -> DataFrame:
    """Columns ``campaign`` and ``product``, the label on most of its rows.

    The unclassified and the missing label don't count; ties go to the label
    that comes first.
    """
    per_label = rows.groupBy("campaign", "product").agg(F.count("*").alias("n"))
    known = ~F.col("product").isin(labels.UNCLASSIFIED_PRODUCT, labels.MISSING_TEXT)
    most = F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "product")))
    return per_label.groupBy("campaign").agg(most["product"].alias("product"))


def suggest_labels(campaigns: DataFrame) -> DataFrame:
    """Adds ``suggested_product`` and ``confidence`` to campaigns and their labels.

    ``product`` may be null.  Every word of a name votes for the labels of the
    other names that hold it, with the square of each label's share of them,
    so words that go with one product outvote those that go with many.  The
    shares of all other names have a small vote, which decides where no word
    does.  ``confidence`` is the chosen label's part of all votes.
    """
    named = campaigns.withColumn("name", base_name(F.col("campaign")))
    examples = named.where("product is not null").select("name", F.col("product").alias("label")).distinct()
    words = F.explode(F.array_distinct(F.split("name", WORD_BREAK))).alias("word")

    # A row per word, however many names hold it: there are few labels.
    counted = F.collect_list(F.struct("label", "n")).alias("labels")
    per_word = examples.select("label", words).groupBy("word", "label").agg(F.count("*").alias("n"))
    per_word = per_word.groupBy("word").agg(counted)
    sizes = examples.groupBy("label").agg(F.count("*").alias("n")).agg(counted).scalar()

    names = named.select("name").distinct()
    voters = names.select("name", words).join(per_word, "word").groupBy("name").agg(F.collect_list("labels").alias("voters"))
    own = examples.groupBy("name").agg(F.collect_set("label").alias("own"))
    count = "array<struct<label:string,n:bigint>>"
    names = names.join(own, "name", "left").join(voters, "name", "left").select(
        "name", F.coalesce("own", F.array().cast("array<string>")).alias("own"),
        F.coalesce("voters", F.array().cast(f"array<{count}>")).alias("voters"), F.coalesce(sizes, F.array().cast(count)).alias("sizes"),
    )

    def others(labels_: Column, label: Column | None = None) -> Column:
        """The examples in ``labels_``, of one label or all, without the name's own."""
        counts = F.filter(labels_, lambda x: x["label"] == label) if label is not None else labels_
        mine = F.array_contains("own", label).cast("int") if label is not None else F.size("own")
        return F.aggregate(counts, F.lit(0).cast("long"), lambda n, x: n + x["n"]) - mine

    def votes(label: Column) -> Column:
        share = others(F.col("sizes"), label) / others(F.col("sizes"))
        vote = lambda word: F.pow((F.greatest(others(word, label), F.lit(0)) + SMOOTHING * share) / (others(word) + SMOOTHING), F.lit(2))
        heard = F.filter("voters", lambda word: others(word) > 0)
        # Rounded, so that the order of the words changes nothing.
        return F.round(F.aggregate(heard, TIE_BREAK * F.pow(share, F.lit(2)), lambda total, word: total + vote(word)), 9)

    rivals = F.filter("sizes", lambda x: others(F.col("sizes"), x["label"]) > 0)
    rivals = F.transform(rivals, lambda x: F.struct((-votes(x["label"])).alias("votes"), x["label"].alias("label")))
    total = F.aggregate("rivals", F.lit(0.0), lambda total, x: total - x["votes"])
    chosen = names.withColumn("rivals", rivals).select(
        "name", F.array_min("rivals")["label"].alias("suggested_product"),
        F.round(F.try_divide(-F.array_min("rivals")["votes"], total), 6).alias("confidence"),
    )
    return named.join(chosen, "name").select(*campaigns.columns, "suggested_product", "confidence")


def suggest_product_labels(
    spark: SparkSession, folder: str, as_of: DateArg = None, history_from: DateArg = None
) -> DataFrame:
    """A suggested product label for every campaign of the reports.

    ``product`` is null for the campaigns that are still to be classified.
    """
    feeds, params = open_run(spark, folder, as_of, history_from)
    path = f"{work_dir(spark, 'suggest_product_labels')}/campaigns"
    campaign_labels(reporting_facts_of(feeds, params)).write.parquet(path)
    return suggest_labels(spark.read.parquet(path))


def closest_names(wanted: DataFrame, known: DataFrame, parts: int = 16) -> DataFrame:
    """For names in ``wanted``, the ``known`` name that was most likely meant.

    Both have a column ``campaign`` without repeats, and ``known`` a
    ``cost_cents``.  Numbers tell campaigns apart, so only names with the same
    digits in the same order are compared.  At most half of the longer name's
    characters may differ; of equally close names the one with the higher cost
    is taken, then the first.  Names without a match are left out.

    Many names may share their digits, or have none: every group is compared
    in ``parts`` parts, each with its share of the wanted names.
    """
    digits = F.regexp_replace("campaign", "[^0-9]", "").alias("digits")
    wanted = wanted.select("campaign", digits, F.pmod(F.xxhash64("campaign"), F.lit(parts)).cast("int").alias("part"))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    known = known.select(F.col("campaign").alias("name"), "cost_cents", digits, every_part)
    shorter, longer = (f(F.length("campaign"), F.length("name")) for f in (F.least, F.greatest))
    pairs = wanted.join(known, ["digits", "part"]).where(2 * (longer - shorter) <= longer)
    pairs = pairs.select("campaign", "name", "cost_cents", longer.alias("longer"), F.levenshtein("campaign", "name").alias("edits"))
    best = F.min(F.struct("edits", (-F.col("cost_cents")).alias("cost"), "name", "longer")).alias("best")
    return pairs.where("2 * edits <= longer").groupBy("campaign").agg(best).select(
        "campaign", F.col("best.name").alias("suggested_campaign"), F.col("best.edits").alias("edits"),
        (1 - F.col("best.edits") / F.col("best.longer")).alias("score"),
    )


def suggest_outcome_matches(spark: SparkSession, folder: str, as_of: DateArg = None) -> DataFrame:
    """Campaigns with outcomes but no spend, each with the spend campaign most likely meant."""
    feeds, params = open_run(spark, folder, as_of)
    facts = build_facts(load_feeds(feeds), params.as_of_col, origin=True)
    outcome = F.col("origin") == "crm"
    path = f"{work_dir(spark, 'suggest_outcome_matches')}/campaigns"
    facts.groupBy("campaign").agg(
        F.count_if(outcome).alias("rows"), F.count_if(~outcome).alias("spend_rows"),
        *[F.sum(m).alias(m) for m in ("goals", "transactions", "revenue", "cost_cents")],
    ).write.parquet(path)
    campaigns = spark.read.parquet(path)
    unmatched = campaigns.where("spend_rows = 0").select("campaign", "rows", "goals", "transactions", "revenue")
    return unmatched.join(closest_names(unmatched, campaigns.where("spend_rows > 0")), "campaign", "left")
