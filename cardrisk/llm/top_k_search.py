"""Exact top-k search by inner product, reading sorted lists without random access.

A block of vectors keeps one list per dimension, sorted by component. A query reads all
lists from their best end, step by step, and adds up what it has seen of every vector. What
it has not seen lies between the list's worst end and the value last read, which gives each
vector a lower and an upper bound. Reading stops as soon as a vector not met in any list
cannot reach the k-th best lower bound; the vectors whose upper bound still can get their
full scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardrisk.sources.tables import read_table

#: Vectors and queries that one task compares; more rows make more tasks, not larger ones.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 512
#: Shares of the lists after which a query looks at its bounds.
STEPS = (0.5, 0.7, 0.85, 1.0)
#: Queries that read the lists in step.
READ_TOGETHER = 128


class SortedLists:
    """A block's vectors with two lists per dimension: best first for queries that want large
    components there, and for those that want small ones. Each entry is kept by its place in
    the list and its gain over the list's worst entry."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.least, self.most = vectors.min(axis=0), vectors.max(axis=0)
        order = np.argsort(vectors, axis=0, kind="stable")
        rising = np.empty_like(order)
        np.put_along_axis(rising, order, np.arange(len(ids))[:, None], axis=0)
        self.places = np.hstack([len(ids) - 1 - rising, rising])
        self.gains = np.hstack([vectors - self.least, self.most - vectors])
        self.ranked = np.sort(self.gains, axis=0)[::-1]

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per query its id, and ids and scores of the k best other vectors, ties to the smaller id."""
        count = len(self.ids)
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])  # one list of each pair counts
        worst = np.maximum(queries, 0) @ self.least + np.minimum(queries, 0) @ self.most
        own = query_ids[:, None] == self.ids
        waiting = np.arange(len(query_ids))
        for share in STEPS:
            read = ceil(share * count)
            seen = self.places < read
            lower = worst[waiting, None] + weights[waiting] @ np.where(seen, self.gains, 0).T
            lower[own[waiting]] = -np.inf
            bar = np.partition(lower, -k, axis=1)[:, -k] if count > k else np.full(len(waiting), -np.inf)
            unread = self.ranked[read - 1] if read < count else np.zeros(self.ranked.shape[1])
            done = np.flatnonzero((worst[waiting] + weights[waiting] @ unread < bar) | (read == count))
            upper = lower[done] + weights[waiting[done]] @ np.where(seen, 0, unread).T
            for query, possible in zip(waiting[done], upper >= bar[done, None], strict=True):
                yield query_ids[query], *self._resolve(np.flatnonzero(possible & ~own[query]), queries[query], k)
            waiting = np.delete(waiting, done)
            if not len(waiting):
                break

    def _resolve(self, able: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores = self.vectors[able] @ query
        best = np.lexsort((self.ids[able], -scores))[:k]
        return self.ids[able][best], scores[best]


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k vectors of largest inner product for each query.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long). Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``. Rows without id or vector, and vectors of another
    length than the query's, take no part. Every query meets every vector, block by block.
    """
    usable = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector", F.size("vector").alias("width"))
    queries = usable.where(is_query)
    total, asked = usable.count(), queries.count()
    across, down = max(1, ceil(total / BLOCK_VECTORS)), max(1, ceil(asked / BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
        return rows.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")))

    def search(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(there):
            lists = SortedLists(there["vec_id"].to_numpy(), np.stack(there["vector"]).astype("f8"))
            for at in range(0, len(asking), READ_TOGETHER):
                part = asking.iloc[at : at + READ_TOGETHER]
                queries = np.stack(part["vector"]).astype("f8")
                for query_id, ids, scores in lists.top(part["vec_id"].to_numpy(), queries, k):
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype("i8")}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")

    keys = ["width", "query_block", "vector_block"]
    best = (
        dealt(queries.dropDuplicates(["vec_id"]), "query_block", down, "vector_block", across).groupBy(*keys)
        .cogroup(dealt(usable, "vector_block", across, "query_block", down).groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_components(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The k best matches of every vector whose id is divisible by ``every``, among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % every == 0, k)
