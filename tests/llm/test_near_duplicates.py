"""Near-duplicate components against comparing all pairs of texts."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cardrisk.llm import near_duplicates
from cardrisk.llm.components import connected_components
from cardrisk.llm.near_duplicates import similar_documents


def word_grams(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    size = min(3, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


def components(links, ids):
    smallest = {n: n for n in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def expected(rows):
    grams = {doc_id: word_grams(text) for doc_id, text in rows}
    links = [
        (a, b) for a, b in combinations(grams, 2)
        if grams[a] and 10 * min(len(grams[a]), len(grams[b])) >= 9 * max(len(grams[a]), len(grams[b]))
        and 100 * len(grams[a] & grams[b]) >= 90 * len(grams[a] | grams[b])
    ]
    smallest = components(links, grams)
    return {(n, len(grams[n]), smallest[n]) for n in grams}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_documents(spark, sf001, odd, table):
    documents = spark.read.parquet(f"{({'sf0.01': sf001, 'odd': odd})[table]}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert {tuple(r) for r in similar_documents(documents).collect()} == expected(rows)


def edited(words, changes, source):
    words = list(words)
    for _ in range(changes):
        words[source.randrange(len(words))] = f"new{source.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("group_texts", [2048, 40])
def test_chains_at_the_threshold_in_one_task_and_in_blocks(spark, monkeypatch, group_texts):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", group_texts)
    source = random.Random(5)
    bases = [[f"w{source.randrange(400)}" for _ in range(length)] for length in (60, 120, 200, 35)]
    texts = [edited(base, source.randrange(5), source) for base in bases for _ in range(40)]
    chain = bases[1]
    for _ in range(15):  # each text is close to the one before, not to the first
        chain = edited(chain, 1, source).split()
        texts.append(" ".join(chain))
    texts += ["one", "ONE", "one two", "one\x85two", "one\ttwo", "", None, " \n", "é É", "É é", "x " * 5000, "x " * 6000]
    rows = list(enumerate(texts))
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("own"))
    assert {tuple(r) for r in similar_documents(documents).collect()} == expected(rows)


def test_long_chain_of_links_and_empty_tables(spark):
    links = [(n, n + 1) for n in range(0, 60)] + [(100, 90), (95, 100)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{n: 0 for n in range(61)}, 90: 90, 95: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_not_shuffled_to_find_their_few_partners(spark, monkeypatch):
    # Made-up texts; only the first two are alike.
    words = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda n: F.concat(F.lit("w"), n + 1000 * F.greatest("id", F.lit(1))))
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words).alias("text"))
    plans, write = {}, near_duplicates.materialize

    def keep(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, purpose)

    monkeypatch.setattr(near_duplicates, "materialize", keep)
    found = near_duplicates.similar_documents(documents, size=5, percent=80)
    assert found.where("component_id <> doc_id").collect() == [(1, 56, 0)]
    assert "BroadcastHashJoin" in plans["shingles"] and "SortMergeJoin" not in plans["shingles"]
