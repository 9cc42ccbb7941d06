"""Keep one row per key under a total order.

``row_number() = 1`` over the key lets Spark insert a partial window-group
limit before the shuffle, so every map task forwards at most one row per key:
a hot key does not travel whole to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import materialize

#: Repeated keys (8 bytes each) that are sent to every task; with more, all rows are shuffled.
MOST_SENT_KEYS = 2_000_000


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first in ``order`` (ties must be identical rows)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_keep_rank", F.row_number().over(w)).filter("_keep_rank = 1").drop("_keep_rank")


def keep_first_of_repeats(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """The same rows as ``keep_first``, for a table that is read from files and repeats few keys.

    Counting the keys' hashes shows which may repeat; only rows with such a key are shuffled and sorted.
    """
    key_hash = F.xxhash64(key)
    repeated = materialize(df.groupBy(key_hash.alias("_hash")).count().where("count > 1").select("_hash"), "repeated-keys")
    if repeated.count() > MOST_SENT_KEYS:
        return keep_first(df, [key], order)
    repeats = key_hash == F.col("_hash")
    return df.join(F.broadcast(repeated), repeats, "left_anti").unionByName(
        keep_first(df.join(F.broadcast(repeated), repeats, "left_semi"), [key], order)
    )


def first_by_time(ts: str, tie: str) -> list[Column]:
    """Order: earliest ``ts`` first with nulls last, ties broken by ``tie``."""
    return [F.col(ts).asc_nulls_last(), F.col(tie).asc()]
