"""Whitening of vectors whose copies are counted once and transformed once.

Equal vectors are grouped first. The covariance is taken over the distinct vectors, each
weighted with one or with the number of its copies, and only they are transformed; every row
then gets the result of its vector. Values are centred before they are multiplied, so a large
common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.groups import join_facts, slice_of, slices_needed
from cardrisk.llm.top_k_search import whole_components
from cardrisk.session import materialize
from cardrisk.sources.tables import read_table

#: Components with less than this share of the variance cannot be told from rounding.
LEAST_SHARE = 1e-12
LONG_MAX = np.iinfo("i8").max


def matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(rows: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of an array computed from each batch: per task first, then place by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(values(batch) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    places = rows.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in places.orderBy("place").collect()])


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors as columns and their eigenvalues, largest first, without those of no variance."""
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > LEAST_SHARE * values.sum()]
    return vectors[:, order], values[order]


def whiten(vectors: DataFrame, components: int, count_copies: bool = False) -> DataFrame:
    """Principal components of every vector, scaled to variance one.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long). The mean and the covariance
    are those of the distinct vectors, or of all rows with ``count_copies``. Returns a row per
    input row and component, numbered from 1 by falling variance: ``vec_id``, ``component``, ``n``
    (the sum of weights), ``deviation`` (squared distance of n times the vector from the sum of
    vectors; null if it does not fit a long), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the covariance of the results is from the
    identity at most).

    Null and empty vectors take no part; lengths must agree, or ValueError is raised. Rows without
    id and repeated rows are returned like others; other input columns are left out. Components
    without variance are not returned, so equal vectors alone, or an empty table, give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.size("vector") > 0).select("vec_id", "vector", slice_of(F.col("vec_id")).alias("slice"))
    distinct = rows.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("slice").alias("own"))
    distinct = materialize(distinct.select(
        "vector", slices_needed(F.col("copies"), F.col("own")).alias("slices"),
        (F.col("copies") if count_copies else F.lit(1).cast("long")).alias("weight"),
    ), "distinct-vectors")
    widths = distinct.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if widths[0] != widths[1]:
        raise ValueError(f"vectors have {widths[0]} to {widths[1]} components; whitening needs one length")
    empty = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if not widths[0]:
        return empty

    def weights(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("weight").to_numpy()

    sums = summed(distinct, lambda b: np.append(weights(b) @ matrix(b, "vector"), weights(b).sum()), "long")
    total, n = sums[:-1], sums[-1]

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = matrix(batch, "vector") - total / n
        return ((centred * weights(batch)[:, None]).T @ centred).ravel()

    covariance = summed(distinct, products, "double").reshape(len(total), -1) / n
    directions, variances = principal_components(covariance, components)
    if not len(variances):
        return empty

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, "vector")
            results = (x - total / n) @ directions / np.sqrt(variances)
            off = n * x - total
            fits = (off.astype("f8") ** 2).sum(1) < LONG_MAX * (1 - 1e-9)
            ends = np.arange(len(x) + 1, dtype="i4") * results.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((off * off).sum(1), mask=~fits), pa.ListArray.from_arrays(ends, pa.array(results.ravel()))],
                [*batch.schema.names, "deviation", "results"],
            )

    done = materialize(
        distinct.mapInArrow(project, "vector array<long>, slices array<long>, weight long, deviation long, results array<double>"),
        "whitened-vectors",
    )
    found = summed(
        done, lambda b: np.append((matrix(b, "results") * weights(b)[:, None]).T @ matrix(b, "results"), weights(b) @ matrix(b, "results")), "double"
    ) / n
    k = len(variances)
    means = found[k * k :]
    error = float(np.abs(found[: k * k].reshape(k, k) - np.outer(means, means) - np.eye(k)).max())
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in variances])
    each = join_facts(rows, done.select("vector", "slices", "deviation", "results"), "vector")
    return each.select("vec_id", "deviation", F.posexplode("results").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def shifted_components(vector: Column) -> Column:
    """floor(64 * x) + 1,000,000 of every component; null if one is null or not finite."""
    return F.transform(whole_components(vector), lambda x: x + 1_000_000)


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """The leading whitened components of every embedding, fitted on the distinct ones."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", shifted_components(F.col("embedding")).alias("vector"))
    return whiten(vectors, components)
