"""Whitening against a plain computation over the list of vectors."""

import numpy as np
import pytest

from cardrisk.llm.whitening import whiten, whitened_embeddings


def plain(rows, components, fit):
    """{id: deviation}, variances as shares, and whitened values up to their sign."""
    fit = np.array(fit, dtype=object)
    n, total = len(fit), fit.sum(0)
    centred = (fit * n - total).astype("f8") / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    whitened = {i: ((np.array(v, object) * n - total).astype("f8") / n) @ vectors[:, order] / np.sqrt(values[order]) for i, v in rows}
    deviation = {i: int(((np.array(v, object) * n - total) ** 2).sum()) for i, v in rows}
    return n, deviation, values[order] / values.sum(), whitened


def check(found, rows, components, fit):
    n, deviation, shares, whitened = plain(rows, components, fit)
    assert len(found) == len(rows) * components
    signs = {}
    for row in found:
        at = row.component - 1
        expected = whitened[row.vec_id][at]
        if abs(expected) > 1e-3:
            signs.setdefault(at, set()).add(bool(row.whitened * expected > 0))
        assert (row.n, row.deviation) == (n, deviation[row.vec_id])
        assert abs(abs(row.whitened) - abs(expected)) < 1e-7
        assert abs(row.explained / shares[at] - 1) < 1e-9 and row.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_embeddings(spark, sf0001, odd, table):
    folder = {"sf0.001": sf0001, "odd": odd}[table]
    rows = [
        (r.vec_id, [int(x) + 1_000_000 for x in np.floor(np.array(r.embedding, "f8") * 64)])
        for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding is not None
    ]
    check(whitened_embeddings(spark, folder).collect(), rows, 16, sorted({tuple(v) for _, v in rows}))


def test_copies_count_once_or_each_time(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(rng.integers(0, 50, (60, 4)).tolist())] + [(100 + i, [9, 9, 9, 40]) for i in range(200)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in [*rows, (7000, None), (7001, [])]], "vec_id long, vector array<long>, slice int")
    distinct = sorted({tuple(v) for _, v in rows})
    check(whiten(vectors, 3).collect(), rows, 3, distinct)
    check(whiten(vectors, 3, count_copies=True).collect(), rows, 3, [v for _, v in rows])


def test_no_variance_no_rows_and_unequal_lengths(spark):
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6]), (None, [5, 6])], "vec_id long, vector array<long>")
    assert whiten(same, 2).count() == whiten(same.limit(0), 2).count() == 0
    line = spark.createDataFrame([(1, [0, 7]), (None, [2, 7]), (1, [0, 7])], "vec_id long, vector array<long>")
    assert sorted((r.component, round(r.whitened, 9) ** 2) for r in whiten(line, 2).collect()) == [(1, 1.0)] * 3
    with pytest.raises(ValueError, match="one length"):
        whiten(line.union(spark.createDataFrame([(3, [1])], line.schema)), 2)
