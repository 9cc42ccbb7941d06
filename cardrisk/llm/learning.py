"""Choosing bounded, repeatable training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(key: Column) -> Column:
    """True for the quarter of keys that no model may learn from; null keys are not held out."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def sample_order(key: Column) -> Column:
    return F.xxhash64(key)


def sample_bound(rows: DataFrame, key: Column, size: int) -> int | None:
    """The hash up to which rows belong to a sample of ``size`` keys; None for an empty table."""
    order = rows.select(sample_order(key).alias("order"))
    return order.orderBy("order").limit(size).agg(F.max("order")).first()[0]
