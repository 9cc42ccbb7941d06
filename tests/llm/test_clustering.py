"""Clustering against measuring every distance in every round."""

import hashlib

import numpy as np
import pytest

from cardrisk.llm.clustering import assign, cluster_vectors, embedding_clusters, squared_distances


def plain_clusters(rows, clusters, rounds):
    """{id: (cluster, squared distance)} and the centroids, by Lloyd's algorithm in whole numbers."""
    rows = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest()))
    centroids = [vector for _, vector in rows[:clusters]]

    def nearest(vector):
        return min((sum((x - y) ** 2 for x, y in zip(vector, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, vector in rows:
            members.setdefault(nearest(vector)[1], []).append(vector)
        centroids = [
            [sum(column) // len(members[number]) for column in zip(*members[number])] if number in members else old
            for number, old in enumerate(centroids)
        ]
    return {vec_id: nearest(vector)[::-1] for vec_id, vector in rows}, centroids


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_embeddings(spark, sf0001, odd, table):
    folder = {"sf0.001": sf0001, "odd": odd}[table]
    rows = [
        (r.vec_id, np.floor(np.array(r.embedding, "f8") * 64).astype(int).tolist())
        for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding is not None
    ]
    expected, centroids = plain_clusters(rows, 16, 3)
    found = embedding_clusters(spark, folder).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected and len(found) == len(rows)
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    for row in found:
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()
        assert row.cluster_inertia == sum(d for c, d in expected.values() if c == row.cluster)


def test_bounds_skip_distances_but_change_nothing():
    rng = np.random.default_rng(5)
    middles = rng.integers(-400, 400, (12, 6))
    vectors = (middles[rng.integers(0, 12, 3000)] + rng.integers(-20, 20, (3000, 6))).astype("i8")
    history = [vectors[:12]]
    measured = squared_distances(vectors, history[0])
    own, measured_in, computed = measured.argmin(1), np.zeros(measured.shape, "i4"), []
    for _ in range(8):
        history.append(np.array([
            vectors[own == c].sum(0) // max(1, (own == c).sum()) if (own == c).any() else history[-1][c] for c in range(12)
        ]))
        own, measured, measured_in, count = assign(vectors, own, measured, measured_in, np.array(history))
        assert (own == squared_distances(vectors, history[-1]).argmin(1)).all()
        computed.append(count)
    assert computed[-1] < vectors.shape[0] * 12 / 10


def test_ties_repeats_nulls_and_small_tables(spark):
    rows = [(n, [n % 4, 2]) for n in range(40)] + [(3, [3, 2]), (3, [3, 2])]
    odd_rows = [(50, None), (51, [1]), (None, [1, 2])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd_rows], "vec_id long, vector array<long>, cluster string")
    assigned, centroids = cluster_vectors(vectors, 2, 6, 2)
    expected, places = plain_clusters([*rows, (None, [1, 2])], 6, 2)
    found = assigned.collect()
    assert len(found) == 43 and {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == places
    few, centroids = cluster_vectors(vectors.where("vec_id < 3"), 2, 6, 2)
    assert few.count() == centroids.count() == 3 and few.selectExpr("max(distance)").first()[0] == 0
    none, centroids = cluster_vectors(vectors.limit(0), 2, 6, 2)
    assert none.count() == centroids.count() == 0
