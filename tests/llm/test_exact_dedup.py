"""Exact duplicates against a plain grouping of the normalised texts."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardrisk.llm.exact_dedup import exact_duplicates, mark_duplicates, text_digest


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_documents_match_plain_grouping(spark, sf0001, odd, table):
    folder = {"sf0.001": sf0001, "odd": odd}[table]
    groups = defaultdict(list)
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        groups[hashlib.sha256(fold(row.text).encode()).hexdigest()].append(row.doc_id)
    expected = {
        (doc_id, max(ids), len(ids), doc_id == max(ids), digest) for digest, ids in groups.items() for doc_id in ids
    }
    assert {tuple(row) for row in exact_duplicates(spark, folder).collect()} == expected


def test_only_ascii_letters_are_folded_and_repeated_rows_keep_one(spark, tmp_path):
    texts = [(1, "Été A"), (2, "été a"), (3, "ÉTÉ a"), (4, "Été a"), (5, None), (6, ""), (7, "same"), (7, "same"), (None, "same")]
    path = str(tmp_path / "rows")
    spark.createDataFrame(texts, "doc_id long, text string").withColumn("kept", F.lit("own column")).coalesce(1).write.parquet(path)
    rows = mark_duplicates(spark.read.parquet(path), text_digest(F.col("text")), F.col("doc_id")).collect()
    assert len(rows) == len(texts)
    assert {r.row.kept for r in rows} == {"own column"}
    assert sorted(r.row.doc_id for r in rows if r.kept) == [2, 3, 4, 6, 7]
    assert {r.group_size for r in rows if r.row.text == "same"} == {3}


def test_a_tiny_filter_gives_the_same_result(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    full, tiny = (
        {(r.row.doc_id, r.keep_rank, r.group_size, r.kept) for r in mark_duplicates(rows, text_digest(F.col("text")), F.col("doc_id"), bits).collect()}
        for bits in (1 << 26, 8)
    )
    assert full == tiny


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert mark_duplicates(rows, text_digest(F.col("text")), F.col("doc_id")).count() == 0
