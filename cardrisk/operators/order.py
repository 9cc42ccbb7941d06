"""Ordered operators without single-partition windows: positions, running totals, lag.

``Window.orderBy`` without ``partitionBy`` moves every row into one task, and a
window partitioned by a hot key (a fleet card, a large score group) moves that
whole key into one task.  The operators here split the order with a coarse
*bucket* expression that never decreases along the order — the hour of an
event time, a piece of the value range, a name prefix — and work in two levels:

1. inside each (group, bucket) an ordinary window gives local positions,
   sums or the previous row;
2. a small table with one row per (group, bucket) gives, through a window
   over the buckets of each group, the offset (or the previous row) carried
   in from the earlier buckets.

Both levels are plain functions of the rows, so any recomputation after a
lost executor yields the same result.  A bucket bounds the work of one task;
the bucket table has one row per (group, bucket), bounded by the number of
buckets the expression can produce, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import shuffle_partitions

#: Pieces into which values are cut, per shuffle partition.
PIECES_PER_PARTITION = 4


def cut_points(df: DataFrame, value: str) -> list[float]:
    """Numbers that cut the rows of ``df`` by ``value`` into pieces of about equal size.

    They come from one quantile sketch over the column, so values crowded into a narrow range are
    spread like any others.  Rows of one value stay together; nulls and NaN are left out.
    """
    pieces = PIECES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    found = df.select(F.col(value).cast("double").alias("v")).approxQuantile("v", [k / pieces for k in range(1, pieces)], 0.5 / pieces)
    return sorted(set(found) - {float("-inf"), float("inf")})


def with_piece(df: DataFrame, value: str, cuts: Sequence[float], name: str = "_piece") -> DataFrame:
    """Add the number of the piece that ``value`` lies in; NaN comes after all numbers."""
    if not cuts:
        return df.withColumn(name, F.when(F.isnan(F.col(value).cast("double")), 1.0).otherwise(0.0))
    cutter = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_number", outputCol=name, handleInvalid="keep")
    return cutter.transform(df.withColumn("_number", F.col(value).cast("double"))).drop("_number")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (groups may have null keys)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    values: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``prefix + v``: sum of ``v`` over the rows of the same group up to and including this one.

    Rows are ordered by ``bucket`` (ascending, nulls last) and then ``order``;
    ``bucket`` must not decrease along ``order``.  Ties in ``order`` get
    distinct running values in an unspecified order (pre-aggregate them).
    """
    x = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = x.select("*", *[F.sum(v).over(inside).alias(f"_local_{v}") for v in values])
    per_bucket = x.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias(f"_bucket_{v}") for v in values])
    # One row per (group, bucket): this window is bounded by the number of buckets.
    earlier = (
        Window.partitionBy(*groups)
        .orderBy(F.col("_bucket").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_bucket.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_bucket_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    out = join_null_safe(local, offsets, [*groups, "_bucket"])
    for v in values:
        out = out.withColumn(prefix + v, F.col(f"_off_{v}") + F.col(f"_local_{v}"))
    return out.drop("_bucket", *[f"_local_{v}" for v in values], *[f"_off_{v}" for v in values])


def global_positions(df: DataFrame, bucket: Column, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1..n over the whole frame in (bucket, order) order."""
    counted = running_totals(df.withColumn("_one", F.lit(1)), [], bucket, order, ["_one"], prefix="_pos")
    return counted.withColumn(name, F.col("_pos_one").cast("long")).drop("_one", "_pos_one")


def previous_in_group(
    df: DataFrame,
    groups: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    columns: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c``: value of ``c`` on the previous row of the same group.

    Rows are ordered by ``bucket`` and then the ``order`` columns, all ascending
    with nulls last; ``bucket`` must not decrease along ``order``, and the
    order should be total inside a group.  The first row of a group gets nulls.
    """
    x = df.withColumn("_bucket", bucket)
    sort = [F.col(c).asc_nulls_last() for c in order]
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*sort)
    local = x.select("*", F.lag(payload).over(inside).alias("_prev_local"))
    # Last row of each (group, bucket): the largest order key, nulls last.
    last_key = F.struct(*[e for c in order for e in (F.col(c).isNull(), F.col(c))])
    lasts = x.groupBy(*groups, "_bucket").agg(F.max_by(payload, last_key).alias("_last"))
    earlier = Window.partitionBy(*groups).orderBy(F.col("_bucket").asc_nulls_last())
    carried = lasts.select(*groups, "_bucket", F.lag("_last").over(earlier).alias("_prev_bucket"))
    out = join_null_safe(local, carried, [*groups, "_bucket"])
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_bucket"))
    for c in columns:
        out = out.withColumn(prefix + c, prev[c])
    return out.drop("_bucket", "_prev_local", "_prev_bucket")
