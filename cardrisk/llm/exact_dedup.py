"""Exact duplicates by two passes over a Bloom filter.

The first pass sets two filter positions per key and keeps those that more than one
row has set. The second pass tests every row against that filter: a row whose positions
were both set again may be repeated and is grouped by its key; every other row is
certainly single and passes through without a shuffle. The filter has a fixed size, so
more rows only mean that more of them are grouped, never a different result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.session import materialize
from cardrisk.sources.tables import read_table

#: Bits of the broadcast filter (8 MB); about ten per row keep false suspects rare.
FILTER_BITS = 1 << 26
#: Parts into which the rows of one key are split when they meet their group.
SLICES = 32


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty. Texts without other letters take the fast way."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text as lower-case hex."""
    return F.sha2(fold_ascii_case(text), 256)


def _is_set(bits: Column, position: Column) -> Column:
    place = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("bigint"), (place % 8).cast("int")) == 1, F.lit(False))


def mark_duplicates(rows: DataFrame, key: Column, rank: Column, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Group rows of equal ``key``; the row with the largest ``rank`` stays.

    Returns ``row`` (all input columns, whatever their names), ``key``, ``keep_rank``,
    ``group_size`` and ``kept``. Rows equal in key and rank: exactly one of them stays. Null
    ranks lose to all others.
    """
    # Written, because row numbers may change when lost rows are read anew.
    tagged = materialize(
        rows.select(F.struct("*").alias("row"), key.alias("key"), rank.alias("rank"), F.monotonically_increasing_id().alias("tag")),
        "keyed-rows",
    )
    spots = [F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(filter_bits)) + 1 for seed in (1, 2)]
    again = (
        tagged.select(F.explode(F.array(*spots)).alias("spot")).groupBy("spot").count().where("count > 1")
        .groupBy(F.bitmap_bucket_number("spot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
    )
    tested = tagged.select("*", spots[0].alias("spot_0"), spots[1].alias("spot_1"))
    for n in (0, 1):
        # At most filter_bits / 8 bytes, however many rows there are.
        part = F.broadcast(again.select(F.col("bucket").alias(f"bucket_{n}"), F.col("bits").alias(f"bits_{n}")))
        tested = tested.join(part, F.bitmap_bucket_number(f"spot_{n}") == F.col(f"bucket_{n}"), "left")
    suspect = _is_set(F.col("bits_0"), F.col("spot_0")) & _is_set(F.col("bits_1"), F.col("spot_1"))
    tested = tested.select("row", "key", "rank", "tag", suspect.alias("suspect"))

    single = tested.where("not suspect").select(
        "row", "key", F.col("rank").alias("keep_rank"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    # One text may make up a third of all rows, so its rows meet their group in several slices.
    suspects = tested.where("suspect").withColumn("slice", F.pmod(F.xxhash64("tag"), F.lit(SLICES)))
    groups = suspects.groupBy("key").agg(
        F.max(F.struct("rank", "tag")).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    groups = groups.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)).cast("array<bigint>")))
    grouped = suspects.join(groups, ["key", "slice"]).select(
        "row", "key", F.col("best.rank").alias("keep_rank"), "group_size", (F.col("tag") == F.col("best.tag")).alias("kept")
    )
    return single.unionByName(grouped)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the copy that stays, the size of its group of equal texts, and the text's digest."""
    digests = read_table(spark, data_dir, "documents").select("doc_id", text_digest(F.col("text")).alias("text_sha256"))
    return mark_duplicates(digests, F.col("text_sha256"), F.col("doc_id")).select(
        "row.doc_id", F.col("keep_rank").alias("keep_id"), "group_size", "kept", F.col("key").alias("text_sha256")
    )
