"""Joining rows to a fact about the group they belong to, however large one group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which the rows of a repeated key are split when they meet their group's fact.
SLICES = 32


def slice_of(row: Column, slices: int = SLICES) -> Column:
    """The part a row belongs to; ``row`` tells the rows of a group apart."""
    return F.pmod(F.xxhash64(row), F.lit(slices))


def slices_needed(count: Column, own: Column, slices: int = SLICES) -> Column:
    """Parts in which a group's fact has to be present: all, or the one of its only row."""
    return F.when(count > 1, F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<bigint>")).otherwise(F.array(own))


def join_facts(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` and ``slice``; ``facts`` holds the array ``slices`` from ``slices_needed``."""
    return rows.join(facts.withColumn("slice", F.explode("slices")).drop("slices"), [key, "slice"], how)


def slices_seen() -> Column:
    """Aggregate of the parts, in column ``slice``, in which a group has rows, one bit for each."""
    return F.expr("bit_or(shiftleft(1L, int(slice)))")


def join_seen(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Join on ``keys`` and ``slice``; ``facts`` holds ``seen`` from ``slices_seen``, so it grows to no more than ``rows``."""
    places = F.sequence(F.lit(0), F.lit(SLICES - 1))
    slices = F.explode(F.filter(places, lambda n: F.getbit("seen", n) == 1).cast("array<bigint>"))
    return rows.join(facts.select("*", slices.alias("slice")).drop("seen"), [*keys, "slice"])
