"""Finds documents that hold passages of benchmark items, changed words allowed.

Fixed masks lie over the words at every position and skip some of them, so a
changed word does not hide a passage.  The masked hashes of the documents are
joined with those of the benchmark; around each hit, document and item are
compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopek.llm.text import bit_of, stored
from kopek.sources.tables import read_table

#: Places of the words that each mask reads, from the place it lies on.  One of
#: them misses any two changed words of ten.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 1, 4, 5, 7))
#: For items of fewer than ``SHORT`` words: one misses any changed word of five.
SHORT_MASKS, SHORT = ((0, 1, 3), (0, 2, 3)), 8
#: Items of fewer words are too common in prose to tell anything there.
LEAST = 5
#: The bitmap that sorts out most positions before they are joined has 2 to the
#: power of this many bits: 16 for every seed, within these limits.
BITS = (19, 23)


def _with_words(df: DataFrame) -> DataFrame:
    """Adds ``words``, the hashes of the letter and digit runs of ``text``."""
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return df.withColumn("words", F.transform(found, lambda w: F.xxhash64(w)))


def _masked(mask: int):
    """The hash of the words under a mask, as a function of word and place."""
    _, *others = (MASKS + SHORT_MASKS)[mask]
    return lambda x, i: F.xxhash64(F.lit(mask), x, *(F.get("words", i + k) for k in others))


def bits_for(seeds: int) -> int:
    """The size of the bitmap for so many seeds, as a power of 2."""
    return min(max((16 * seeds).bit_length(), BITS[0]), BITS[1])


def _bitmap(keys: DataFrame, size: int) -> Column:
    """A constant array of 2 to the power of ``size`` bits with those of all ``key`` set."""
    word, bit = bit_of(F.col("key"), size)
    rows = keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    bits = {row.word: row.bits for row in rows}
    return F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(1 << (size - 6)))), ",").cast("array<bigint>")


def _whole_lines(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``id`` and ``item`` of the short items that are a whole line of a text."""
    lines = _with_words(texts.select("id", F.explode(F.split("text", "\n", -1)).alias("text")))
    lines = lines.where(F.size("words").between(1, LEAST - 1)).select("id", "words").distinct()
    return lines.join(items, "words").select("id", "item")


def find_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    min_equal: int = 8,
) -> DataFrame:
    """Columns ``id_col``, ``items`` and ``contaminated``, one row per row.

    ``items`` lists the benchmark items of which a document holds ``window``
    words in a row with at least ``min_equal`` of them equal.  Case and
    punctuation do not count.  Of an item with fewer words than ``window`` the
    same share must be equal; an item with fewer than five words must be a
    whole line of the document.  Items without words are in no document.  Null
    texts are empty.  Rows with a null id have no items.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    items = _with_words(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")))
    items = stored(spark, items.where("size(words) > 0 and item is not null").select("item", "words"), "benchmark_items")
    tiny, items = items.where(F.size("words") < LEAST), items.where(F.size("words") >= LEAST)
    seeds = None
    short = items.where(F.size("words") < SHORT)
    masks = MASKS if short.isEmpty() else MASKS + SHORT_MASKS
    for mask, places in enumerate(masks):
        whole = F.greatest(F.size("words") - places[-1], F.lit(0))
        part = (items if mask < len(MASKS) else short).select("item", F.posexplode(F.slice(F.transform("words", _masked(mask)), F.lit(1), whole)))
        seeds = part if seeds is None else seeds.union(part)
    seeds = stored(spark, seeds.toDF("item", "place", "key"), "benchmark_seeds")
    size = bits_for(seeds.count())
    bitmap = _bitmap(seeds, size)

    def hits(mask: int) -> Column:
        """Place and hash of the positions whose bit is set."""
        def look(x: Column, i: Column) -> Column:
            word, bit = bit_of(x, size)
            return F.when(F.get(bitmap, word).bitwiseAND(bit) != 0, F.struct(i.alias("place"), x.alias("key")))

        return F.filter(F.transform(f"masked{mask}", look), lambda hit: hit.isNotNull())

    masked = _with_words(texts.where("id is not null")).select(
        "id", *(F.transform("words", _masked(mask)).alias(f"masked{mask}") for mask in range(len(masks)))
    )
    found = masked.select("id", F.explode(F.concat(*map(hits, range(len(masks))))).alias("hit"))
    aligned = (
        found.select("id", "hit.key", F.col("hit.place").alias("at")).join(seeds, "key")
        .select("id", "item", (F.col("at") - F.col("place")).alias("shift")).distinct()
    )
    suspects = (
        aligned.join(items.withColumnRenamed("words", "sought"), "item")
        .groupBy("id").agg(F.collect_list(F.struct("item", "shift", "sought")).alias("suspects"))
    )
    suspects = stored(spark, suspects, "benchmark_suspects")

    def passage(suspect: Column) -> Column:
        """Whether some window of the item agrees with the words beside it."""
        equal = F.transform(
            suspect["sought"],
            lambda w, i: F.coalesce((F.get("words", suspect["shift"] + i) == w).cast("int"), F.lit(0)),
        )
        length = F.least(F.size(suspect["sought"]), F.lit(window))
        agree = lambda start: F.aggregate(F.slice(equal, start, length), F.lit(0), lambda n, e: n + e)
        starts = F.sequence(F.lit(1), F.size(suspect["sought"]) - length + 1)
        return F.exists(starts, lambda start: agree(start) * window >= length * min_equal)

    # Exploded before the comparison, so that the words are read once and not for every place compared.
    held = (
        _with_words(texts.join(suspects.hint("merge"), "id"))
        .select("id", "words", F.explode("suspects").alias("suspect")).where(passage(F.col("suspect")))
        .select("id", "suspect.item")
    )
    if not tiny.isEmpty():
        held = held.union(_whole_lines(texts.where("id is not null"), tiny))
    held = held.groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    items_held = F.coalesce("items", F.array().cast(held.schema["items"].dataType))
    return texts.select("id").join(held, "id", "left").select(
        F.col("id").alias(id_col), items_held.alias("items"), (F.size(items_held) > 0).alias("contaminated")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the benchmark items that it holds passages of."""
    return find_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
