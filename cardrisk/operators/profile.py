"""Column profiling in single passes: null counts, cardinality, constants, quantiles.

Most per-column statistics are computed as one aggregate row over all columns and
then unpivoted, so a 23-column profile is one pass, not 23.  Exact quantiles
never hold a group's values in one task: values are counted per distinct
value, ranked with ``running_totals`` and the order statistics picked out.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.order import cut_points, running_totals, with_piece


def stack_columns(row: DataFrame, groups: Sequence[str], names: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn one aggregate row with columns ``<field>__<name>`` into one row per name.

    ``fields`` maps output column -> prefix used in ``row``.
    """
    entries = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{p}__{n}").alias(out) for out, p in fields.items()])
        for n in names
    ]
    return row.select(*groups, F.explode(F.array(*entries)).alias("e")).select(*groups, "e.*")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows and null count per column: (column_name, rows, missing)."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"miss__{c}") for c in columns],
    )
    return stack_columns(row, ["rows"], columns, {"missing": "miss"})


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct values per column, a null counting as one value when present.

    Each column is grouped on its own, so a row isn't copied once for every column.
    """
    return reduce(DataFrame.unionByName, [
        df.groupBy(c).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_unique")
        )
        for c in columns
    ])


def constant_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Whether each column holds at most one value (null counting as a value).

    Needs no distinct count: min = max with no null, or all null.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            (
                (F.count(c) == 0)
                | ((F.count_if(F.col(c).isNull()) == 0) & (F.min(c) == F.max(c)))
            ).alias(f"const__{c}")
            for c in columns
        ],
    )
    return stack_columns(row, ["rows"], columns, {"constant": "const"})


def ranked_values(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """One row per group and distinct non-null value: ``cnt`` rows, ``cum_cnt`` up to it, ``n`` in the group."""
    rows = df.filter(F.col(value).isNotNull())
    counts = rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))
    pieces = with_piece(counts, value, cut_points(rows, value))
    cum = running_totals(pieces, groups, F.col("_piece"), [F.col(value).asc()], ["cnt"]).drop("_piece")
    if groups:
        totals = counts.groupBy(*groups).agg(F.sum("cnt").alias("n"))
        return cum.join(totals, list(groups))
    return cum.withColumn("n", counts.agg(F.sum("cnt")).scalar())


def exact_cut_points(df: DataFrame, groups: Sequence[str], value: str, parts: int) -> DataFrame:
    """Per group the array ``cuts``: for k = 1 .. parts - 1 the smallest value that at least k / parts of the rows don't exceed.

    Equal cut points are listed once; nulls are left out.
    """
    reached = [
        F.min(F.when(F.col("cum_cnt") * parts >= k * F.col("n"), F.col(value))) for k in range(1, parts)
    ]
    return ranked_values(df, groups, value).groupBy(*groups).agg(F.array_sort(F.array_distinct(F.array(*reached))).alias("cuts"))


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Linear-interpolated quantiles per group (as numpy's default and SQL quantile_cont).

    For probability p over n values: h = 1 + p (n - 1); the result lies
    between the order statistics at floor(h) and ceil(h).  Also returns ``n``.
    """
    ranked = ranked_values(df, groups, value)
    ranked = ranked.withColumn("first_rank", F.col("cum_cnt") - F.col("cnt") + 1)

    def h(p: float) -> Column:
        return F.lit(1.0) + F.lit(p) * (F.col("n") - 1)

    def covers(rank: Column) -> Column:
        return (F.col("first_rank") <= rank) & (rank <= F.col("cum_cnt"))

    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        aggs.append(F.max(F.when(covers(F.floor(h(p))), F.col(value))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(covers(F.ceil(h(p))), F.col(value))).alias(f"_hi_{name}"))
        aggs.append(F.first(h(p) - F.floor(h(p))).alias(f"_fr_{name}"))
    picked = ranked.groupBy(*groups).agg(*aggs)
    out = [*groups, "n"]
    for name in probs:
        lo, hi, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        out.append((lo + fr * (hi - lo)).alias(name))
    return picked.select(*out)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Median of each column, the mean of the two middle values for even counts; nulls are left out.

    A quantile sketch brackets the middle of each column.  A second pass counts the values below the
    bracket and groups only those inside, about one in a thousand where values differ.
    """
    value = {c: F.col(c).cast("double") for c in columns}
    near = df.agg(*[F.percentile_approx(value[c], [0.4995, 0.5005], 10_000).alias(f"q{i}") for i, c in enumerate(columns)]).first()
    bracket = {c: near[f"q{i}"] for i, c in enumerate(columns) if near[f"q{i}"]}
    if not bracket:
        return dict.fromkeys(columns)
    bounds = {c: (F.lit(float(low)), F.lit(float(high))) for c, (low, high) in bracket.items()}
    # The value next to either end is kept too, as a middle value of few rows may lie there.
    around = df.agg(*[a for i, (c, (low, high)) in enumerate(bounds.items()) for a in (
        F.count(value[c]).alias(f"n{i}"), F.count_if(value[c] < low).alias(f"b{i}"),
        F.max(F.when(value[c] < low, value[c])).alias(f"l{i}"), F.min(F.when(value[c] > high, value[c])).alias(f"h{i}"),
    )]).first()
    inside = F.array(*[
        F.when((value[c] >= low) & (value[c] <= high), F.struct(F.lit(c).alias("c"), value[c].alias("v"))) for c, (low, high) in bounds.items()
    ])
    counts = df.select(F.explode(F.filter(inside, lambda e: e.isNotNull())).alias("e")).groupBy("e.c", "e.v").count()
    upto = F.sum("count").over(Window.partitionBy("c").orderBy("v"))
    ranked = counts.select("c", "v", "count", upto.alias("upto"))
    medians = dict.fromkeys(columns)
    ranks = {c: [(around[f"n{i}"] + 1) // 2 - around[f"b{i}"], around[f"n{i}"] // 2 + 1 - around[f"b{i}"]] for i, c in enumerate(bounds)}
    wanted = reduce(or_, [
        (F.col("c") == c) & ((F.col("upto") - F.col("count") < rank) & (F.col("upto") >= rank)) for c, both in ranks.items() for rank in both
    ])
    found = ranked.where(wanted).collect()
    for i, (c, both) in enumerate(ranks.items()):
        middle = []
        for rank in both:
            own = [r.v for r in found if r.c == c and r.upto - r["count"] < rank <= r.upto]
            middle.append(own[0] if own else around[f"l{i}"] if rank < 1 else around[f"h{i}"])
        medians[c] = middle[0] + 0.5 * (middle[1] - middle[0]) if middle[0] != middle[1] else middle[0]
    return medians
