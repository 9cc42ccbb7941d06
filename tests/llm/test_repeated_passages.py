"""Removal of repeated passages against a table of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardrisk.llm import repeated_passages
from cardrisk.llm.repeated_passages import passage_removal, remove_repeated, repeated_starts, repeated_windows


def expected(rows, length=200):
    data = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = Counter(d[k : k + length] for _, d in data for k in range(len(d) - length + 1))
    found = set()
    for doc_id, d in data:
        removed = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - length + 1):
            if windows[d[k : k + length]] > 1:
                removed[k : k + length] = True
        kept = bytes(b for b, out in zip(d, removed, strict=False) if not out)
        spans = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        found.add((doc_id, len(d), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return found


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=6), st.integers(1, 9))
def test_common_prefixes(runs, length):
    data = b"\xff".join(run.encode() for run in runs) + b"\xff"
    windows = Counter(data[k : k + length] for k in range(len(data) - length + 1))
    found = repeated_starts(np.frombuffer(data, "u1"), length)
    for k in range(len(data) - length + 1):
        if b"\xff" not in data[k : k + length]:
            assert found[k] == (windows[data[k : k + length]] > 1)


def test_text_without_recurring_strings_is_left_out_of_the_sort():
    source = random.Random(5)
    passage = source.randbytes(600).replace(b"\xff", b"-")
    runs = [source.randbytes(source.randrange(200, 300)).replace(b"\xff", b"-") + passage[k : k + 260] for k in range(0, 340, 20)]
    data = b"".join(run + b"\xff" for run in runs)
    windows = Counter(data[k : k + 200] for k in range(len(data) - 199))
    found = repeated_windows(np.frombuffer(data, "u1"), 200)
    assert found.any()
    for k in range(len(data) - 199):
        if b"\xff" not in data[k : k + 200]:
            assert found[k] == (windows[data[k : k + 200]] > 1)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_documents(spark, sf0001, odd, table):
    folder = {"sf0.001": sf0001, "odd": odd}[table]
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert {tuple(r) for r in passage_removal(spark, folder).collect()} == expected(rows)


@pytest.mark.parametrize("anchor_runs", [400, 2])
def test_passages_in_varied_surroundings(spark, monkeypatch, anchor_runs):
    monkeypatch.setattr(repeated_passages, "ANCHOR_RUNS", anchor_runs)
    source = random.Random(2)
    word = lambda: "".join(source.choice("abcdefgé ") for _ in range(7))
    passage = "".join(word() for _ in range(60))
    texts = []
    for _ in range(60):
        start = source.randrange(200)
        texts.append("".join(word() for _ in range(20)) + passage[start : start + source.randrange(150, 300)] + "".join(word() for _ in range(9)))
    texts += ["a" * 700, "ab" * 300, "x" * 199, "x" * 199, "y" * 200, "y" * 200, "z" * 201, "", None, passage, passage]
    rows = list(enumerate(texts))
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("own"))
    found = remove_repeated(documents).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert {tuple(r) for r in found} == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "q" * 10 + "".join(map(str, range(150)))), (None, "".join(map(str, range(150))))] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_removed == r.n_bytes for r in remove_repeated(documents).collect()] == [True] * 4
    assert remove_repeated(documents.limit(0)).count() == 0
