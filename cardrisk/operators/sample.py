"""Random samples of an exact size, the same whatever the order or partitioning of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the hash looked at per pass, and rows among which the last ones are found by sorting.
STEP_BITS, FEW_ROWS = 16, 100_000


def fixed_size_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """``n`` rows of ``df``, or all if there are at most ``n``, each with the same chance.

    ``key`` must tell the rows apart.  A row belongs to the sample if its key's hash is among the
    ``n`` smallest.  The bound is found by counting hashes by their leading bits and then looking
    only into the part that holds it, so the table is never sorted.
    """
    if n <= 0:
        return df.limit(0)
    order = F.xxhash64(F.lit(seed), F.col(key))
    rows, left, bits = df.select(order.alias("h"), F.col(key).alias("k")), n, 64
    while bits > 0:
        bits -= STEP_BITS
        part = F.shiftright("h", bits)
        counts = {r.part: r["count"] for r in rows.groupBy(part.alias("part")).count().collect()}  # at most 2^STEP_BITS rows
        if bits == 64 - STEP_BITS and sum(counts.values()) <= n:
            return df
        for own in sorted(counts):
            if left <= counts[own]:
                break
            left -= counts[own]
        rows = rows.where(part == own)
        if counts[own] <= FEW_ROWS:
            break
    last = rows.orderBy("h", "k").limit(left).agg(F.max(F.struct("h", "k")).alias("last")).first()["last"]
    return df.where((order < last.h) | ((order == last.h) & (F.col(key) <= last.k)))
