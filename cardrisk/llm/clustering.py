"""Centroid clustering of whole-number vectors that skips most distances.

Every vector keeps the exact distance to each centroid from the last time it was computed,
and the round of that time. The centroids of all rounds are kept too, so a stored distance
can be off by no more than the length of the one straight step from the centroid's old place
to its present one; steps there and back cancel, which makes these bounds tighter than adding
up the steps of every round. Only a centroid that could, by its bounds, be as near as the own
one is measured again. Vectors, distances and centroids are whole numbers, so assignments and
ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.top_k_search import whole_components
from cardrisk.session import materialize
from cardrisk.sources.tables import read_table

#: Rows whose distances a task holds at once.
ROWS_AT_ONCE = 8192
#: Bounds are widened by this share, more than rounding can take from them.
SLACK = 1e-9

STATE = "vec_id long, vector array<long>, cluster int, measured array<long>, measured_in array<int>"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances; sums of products stay whole in doubles while components are below 2^22."""
    v, c = vectors.astype("f8"), centroids.astype("f8")
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype("i8")


def assign(vectors: np.ndarray, own: np.ndarray, measured: np.ndarray, measured_in: np.ndarray,
           history: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid of the last round in ``history`` (rounds x clusters x components).

    Takes the cluster, squared distances and their rounds as the round before left them. Returns
    the new ones and how many distances were computed.
    """
    now, centroids = len(history) - 1, history[-1]
    own, measured, measured_in = own.copy(), measured.copy(), measured_in.copy()
    rows, numbers = np.arange(len(vectors)), np.arange(len(centroids))
    # The way of each centroid from its place in every round to the present one.
    moved = np.sqrt(((history - centroids).astype("f8") ** 2).sum(2))
    reach = np.sqrt(measured)
    most = reach[rows, own] + moved[measured_in[rows, own], own]
    least = reach - moved[measured_in, numbers]
    least[rows, own] = np.inf

    def near() -> np.ndarray:
        return least <= (most * (1 + SLACK) + SLACK)[:, None]

    def measure(row: np.ndarray, cluster: np.ndarray) -> None:
        measured[row, cluster] = ((vectors[row] - centroids[cluster]) ** 2).sum(1)
        measured_in[row, cluster] = now

    failed = np.flatnonzero(near().any(1))
    measure(failed, own[failed])
    most[failed] = np.sqrt(measured[failed, own[failed]])
    row, cluster = np.nonzero(near())
    measure(row, cluster)
    exact = np.where(measured_in[failed] == now, measured[failed], np.iinfo("i8").max)
    own[failed] = exact.argmin(1)
    return own, measured, measured_in, len(failed) + len(row)


def _assigner(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
        ends = np.arange(len(values) + 1, dtype="i4") * values.shape[1]
        return pa.ListArray.from_arrays(ends, pa.array(values.ravel(), kind))

    def square(batch: pa.RecordBatch, name: str) -> np.ndarray:
        return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                vectors = square(batch, "vector")
                if len(history) == 1:
                    measured = squared_distances(vectors, history[0])
                    cluster, measured_in = measured.argmin(1), np.zeros(measured.shape, "i4")
                else:
                    cluster, measured, measured_in, _ = assign(
                        vectors, batch.column("cluster").to_numpy(), square(batch, "measured"), square(batch, "measured_in"), history
                    )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()),
                     lists(measured, pa.int64()), lists(measured_in, pa.int32())],
                    ["vec_id", "vector", "cluster", "measured", "measured_in"],
                )

    return run


def start_order(vec_id: Column, seed: int) -> Column:
    """Random but repeatable order of the vectors; the first ones are the first centroids."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), vec_id.cast("string")), 256)


def squared_distance(vector: Column, centroid: Column) -> Column:
    return F.aggregate(F.zip_with(vector, centroid, lambda x, c: (x - c) * (x - c)), F.lit(0).cast("long"), lambda s, x: s + x)


def cluster_vectors(vectors: DataFrame, width: int, clusters: int, rounds: int, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Lloyd's algorithm over the vectors of ``width`` components: ``vec_id`` (long), ``vector`` (array of long).

    The first centroids are vectors in ``start_order``. Each round assigns every vector to the
    nearest centroid, ties to the smaller number, and moves each centroid to the rounded-down
    mean of its vectors; one without vectors stays. A last assignment follows.

    Returns the assignment (``vec_id``, ``vector``, ``cluster``, ``distance`` squared), one row per
    input row, and one row per centroid (``cluster``, ``centroid``). Other input columns are left
    out. Vectors that are null or of another length take no part; rows without id do, but start a
    centroid only if ids run out. Repeated rows count each time. With fewer vectors than clusters
    there is a centroid per vector, and none for an empty table.
    """
    spark = vectors.sparkSession
    state = vectors.where(F.size("vector") == width).select("vec_id", "vector")
    first = state.orderBy(start_order(F.col("vec_id"), seed).asc_nulls_last(), "vector").limit(clusters).collect()
    history = [[row.vector for row in first]]
    for _ in range(rounds + 1 if first else 0):
        state = materialize(state.mapInArrow(_assigner(np.array(history, "i8")), STATE), "cluster-round")
        if len(history) <= rounds:
            sums = state.groupBy("cluster").agg(
                F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("vector")[i]) for i in range(width)]).alias("sums")
            )
            means = {row.cluster: [total // row.n for total in row.sums] for row in sums.collect()}
            history.append([means.get(number, old) for number, old in enumerate(history[-1])])
    if not first:
        state = state.withColumn("cluster", F.lit(0))
    # One row per cluster.
    centroids = spark.createDataFrame(list(enumerate(history[-1])), "cluster int, centroid array<long>")
    assigned = state.join(F.broadcast(centroids), "cluster")
    return assigned.select("vec_id", "vector", "cluster", squared_distance(F.col("vector"), F.col("centroid")).alias("distance")), centroids


def centroid_digest(centroid: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def embedding_clusters(spark: SparkSession, data_dir: str, clusters: int = 16, rounds: int = 3, width: int = 64) -> DataFrame:
    """Cluster of every embedding of ``width`` finite components, scaled by 64 and rounded down.

    With the squared distance to its centroid, the sum of these over the cluster and over all
    vectors, and a digest by which runs can be compared centroid by centroid.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    assigned, centroids = cluster_vectors(vectors, width, clusters, rounds)
    sums = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row per cluster.
    facts = spark.createDataFrame(
        [(row.cluster, sums.get(row.cluster, 0), sum(sums.values()), centroid_digest(row.centroid)) for row in centroids.collect()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
