"""Repeated passages, periodic runs and ranked search against plain Python.

All texts here are made up for the tests.
"""

import random

import plain
import pytest
from pyspark.sql import functions as F

from kopek.llm import batches, lexical_search, periodic_runs, substring_dedup

RNG = random.Random(7)
SOME = [f"w{i}" for i in range(40)]
PASSAGE = " ".join(RNG.choices(SOME, k=30))


def prose(n):
    return " ".join(RNG.choices(SOME, k=n))


# Null, blank and very long texts, copies, shared passages, words that repeat on and on.
TEXTS = [
    None, "", " \n\t", "one", PASSAGE, PASSAGE, f"{prose(20)}\n{PASSAGE}\x0b{prose(9)}", PASSAGE.rsplit(" ", 18)[0],
    f"{prose(5)} {PASSAGE[:60]} é {PASSAGE[60:]}", "word " * 30_000, "a b " * 9 + "a c", "x" * 200_000,
    " ".join([*["a b c"] * 6, *["b c"] * 5, "c"]), prose(20_000), *(prose(200) for _ in range(20)),
    "é ü é ü é ü é ü é", "p p p p p", "p p p p p p q q q q q q p p p p p p",
]
SCHEMA = "doc_id long, text string, n_words string, `odd name` int, row string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", i, "r") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repeated_passages_equal_plain_python(spark, docs, monkeypatch):
    expected = plain.repeated_passages(dict(enumerate(TEXTS)))
    for size in (1 << 22, 300):
        # Small parts, so that passages meet across parts, too.
        monkeypatch.setattr(batches, "PART", size)
        left = substring_dedup.drop_repeated_passages(docs)
        assert sorted(left.columns) == sorted([*docs.columns, "n_removed"])
        got = {r.doc_id: (r.n_words, r.n_removed, plain.digest(r.text)) for r in left.collect()}
        assert got == expected


def test_repeated_passages_of_null_and_repeated_ids(spark):
    # Equal texts under a null id, under one id twice, and under a larger id.
    df = spark.createDataFrame([(None, PASSAGE), (3, PASSAGE), (3, PASSAGE), (3, "short"), (4, PASSAGE), (None, None)],
                               "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in substring_dedup.drop_repeated_passages(df).collect())
    assert got == [(0, 0, 0), (0, 30, 0), (3, 1, 0), (3, 30, 0), (3, 30, 0), (4, 30, 30)]
    assert substring_dedup.drop_repeated_passages(df.limit(0)).count() == 0


def test_runs_equal_plain_python(docs):
    found = periodic_runs.find_periodic_runs(docs).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        if row.doc_id != 13:  # Every period is tried in plain Python, which takes too long here.
            runs, collapsed = plain.periodic_runs(TEXTS[row.doc_id])
            assert ([tuple(r) for r in row.runs], row.collapsed) == (runs, collapsed), row.doc_id


def test_runs_of_random_words_of_few_kinds(spark):
    # Few different words, so that runs of many periods overlap.
    texts = [" ".join(RNG.choices("ab" if i % 2 else "abc", k=RNG.randint(1, 300))) for i in range(150)]
    texts += [" ".join((RNG.choices("ab", k=p) * 20)[: 8 * p]) for p in range(1, 40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_periodic_runs(df).collect()}
    assert got == {i: plain.periodic_runs(t) for i, t in enumerate(texts)}


def test_digests_name_the_longest_run(spark, docs):
    rows = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.find_periodic_runs(docs)).collect()}
    last = rows[len(TEXTS) - 1]
    assert (last.n_runs, last.start, last.length, last.period, last.exponent_milli) == (3, 0, 6, 1, 6000)
    assert last.runs_sha256 == plain.digest("0,6,1\n6,6,1\n12,6,1\n") and last.collapsed_sha256 == plain.digest("p q p")
    assert tuple(rows[0])[1:6] == (0, None, None, None, None) and rows[0].runs_sha256 == plain.digest("")
    empty = periodic_runs.find_periodic_runs(docs.limit(0))
    assert empty.count() == 0


@pytest.mark.parametrize("together", [10_000, 20])
def test_ranks_equal_plain_python(spark, docs, monkeypatch, together):
    monkeypatch.setattr(lexical_search, "TOGETHER", together)
    queries = {1: "w1 w2 w3 W3", 2: PASSAGE, 3: None, 4: "unknown", 5: "p; é, ü WORD", 6: "w1", 7: " ".join(SOME)}
    df = spark.createDataFrame([*queries.items(), (1, "w1 w2 w3 W3"), (None, "w1")], "item_id int, text string")
    got = sorted(tuple(r) for r in lexical_search.rank_documents(docs, df).collect())
    assert got == plain.ranked(dict(enumerate(TEXTS)), queries)


def test_ranks_of_copies_and_of_nothing(spark, docs):
    copies = spark.createDataFrame([(i, PASSAGE) for i in range(50)] + [(90 + i, prose(30)) for i in range(60)] + [(None, PASSAGE)],
                                   "doc_id long, text string")
    query = spark.createDataFrame([("q", PASSAGE)], "item_id string, text string")
    rows = lexical_search.rank_documents(copies, query).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in rows] == [(i + 1, i) for i in range(10)]
    assert lexical_search.rank_documents(copies.limit(0), query).count() == 0
    assert lexical_search.rank_documents(copies, query.limit(0)).count() == 0


def test_bounds_are_never_below_scores(spark, docs):
    query = spark.createDataFrame([(0, " ".join(SOME))], "item_id int, text string")
    everything = lexical_search.rank_documents(docs, query, top=len(TEXTS)).count()
    assert everything == sum(any(w in plain.words(t) for w in SOME) for t in TEXTS)
    assert docs.select(F.count("*")).first()[0] == len(TEXTS)
