"""Top-k search against comparing every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import top_k_search
from cardrisk.llm.top_k_search import nearest_embeddings, top_k


def best_matches(rows, k):
    """By plain comparison: {(query, rank, vector, score)}."""
    found = set()
    for query, asked in rows:
        if query % 20 == 0:
            scores = sorted((-int(np.dot(asked, vector)), other) for other, vector in rows if other != query)
            found |= {(query, rank + 1, other, -score) for rank, (score, other) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_embeddings(spark, sf0001, odd, table):
    folder = {"sf0.001": sf0001, "odd": odd}[table]
    rows = [
        (r.vec_id, np.floor(np.array(r.embedding, "f8") * 64).astype(int))
        for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding is not None
    ]
    assert {tuple(r) for r in nearest_embeddings(spark, folder).collect()} == best_matches(rows, 20)


def test_ties_small_tables_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "BLOCK_VECTORS", 7)
    monkeypatch.setattr(top_k_search, "BLOCK_QUERIES", 1)
    rows = [(n, [n % 3 - 1, 0, 2]) for n in range(45)]
    extra = [(60, None), (80, [0, 0, 0]), (None, [1, 1, 1])]
    vectors = spark.createDataFrame(rows + extra, "vec_id long, vector array<long>")
    found = {tuple(r) for r in top_k(vectors, F.col("vec_id") % 20 == 0, 5).collect()}
    assert found == best_matches([*rows, (80, [0, 0, 0])], 5)
    few = top_k(vectors.where("vec_id in (0, 1, 2)"), F.col("vec_id") % 20 == 0, 5).collect()
    assert len(few) == 2
    assert top_k(vectors.limit(0), F.col("vec_id") % 20 == 0, 5).count() == 0


def test_components_that_are_not_finite(spark):
    rows = spark.createDataFrame([([0.5, -0.01],), ([float("nan"), 1.0],), ([float("-inf")],), ([None, 1.0],), (None,)], "x array<float>")
    assert [r[0] for r in rows.select(top_k_search.whole_components(F.col("x"))).collect()] == [[32, -1], None, None, None, None]
