"""Packs tokenised documents into training sequences of a fixed length.

Documents of equal length are interchangeable, so the packing is planned on the histogram
of lengths, which never has more rows than the sequence has tokens. Each planned pattern is
filled greedily with the longest document that fits; then its shortest document (never its
only one) gives way to two unpacked ones if these fill the gap more tightly. A pattern is repeated as often as
the histogram allows, and the documents take their places by their rank among equals.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardrisk.llm.vocabulary import WordMemory, kept_encoder, tokenizer_file
from cardrisk.session import materialize, shuffle_partitions
from cardrisk.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Words of Latin and Cyrillic letters and of marks, other than the apostrophe and those of
#: special tokens, fall into letters and marks before the merges. All else goes through the
#: whole tokenizer, which takes three times as long.
LETTERS, MARKS = "a-zß-öø-ɏа-џ", r"!-&(-/:;=-@\[-`{}~"
PLAIN, PARTS = re.compile(f"[{LETTERS}{MARKS}]+"), re.compile(f"[{LETTERS}]+|[{MARKS}]+")
#: Byte-level vocabularies write each byte as a character: printable ones as themselves, the
#: others as those from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(sorted(set(range(256)) - PRINTABLE))}


def cut_into_pieces(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Tokenise ``text`` and cut documents longer than ``capacity`` into pieces.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned
    32-bit token ids). Every document ends with ``end_id``; a null or empty text is that id
    alone. Other input columns are left out.
    """
    with open(tokenizer or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()  # sent with the task: executors need not have the file

    def pieces(batches: Iterator) -> Iterator:
        import pyarrow as pa

        memory = kept_encoder(definition, lambda: _word_ids(definition))
        end, width = end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = memory.join(_words(text.as_py() or "")) + end
                rows += [(doc_id, k, at // 4, ids[at : at + width]) for k, at in enumerate(range(0, len(ids), width))]
                if len(rows) >= 2000:
                    yield _piece_batch(pa, rows)
                    rows = []
            if rows:
                yield _piece_batch(pa, rows)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def _word_ids(definition: str) -> WordMemory:
    """The ids of words in a tokenizer's vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    model, packed = tokenizer.model, [n.to_bytes(4, "little") for n in range(tokenizer.get_vocab_size())]

    @lru_cache(maxsize=100_000)
    def part_ids(part: str) -> bytes:
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return b"".join([packed[token.id] for token in model.tokenize(part)])

    def encode(words: list[bytes]) -> Iterator[bytes]:
        for word in words:
            text = word.decode()
            folded = text.lower()
            if PLAIN.fullmatch(folded):
                yield b"".join(map(part_ids, PARTS.findall(folded)))
            else:
                yield b"".join([packed[n] for n in tokenizer.encode(text, add_special_tokens=False).ids])

    return WordMemory(encode)


def _words(text: str) -> list[bytes]:
    """Words between blanks. The tokenizer ignores case, so A-Z are folded to have fewer
    different words, unless the text may hold a special token, whose case matters."""
    data = text.encode().replace(b"\n", b" ")
    return (data if b"<|" in data else data.lower()).split(b" ")


def _piece_batch(pa, rows: list[tuple]):
    doc_id, piece, start, ids = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "piece", "start", "length", "ids"],
    )


def _tighter_pair(lengths: list[int], free: Counter, smallest: int, room: int) -> tuple[int, int] | None:
    """The two unpacked lengths that fill ``room`` best, if they fill more than ``smallest`` does."""
    best, pair = smallest, None
    low, high = 0, bisect_right(lengths, room) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room or free[lengths[high]] <= 0 or (low == high and free[lengths[low]] < 2):
            high -= 1
        elif free[lengths[low]] <= 0:
            low += 1
        else:
            if total > best:
                best, pair = total, (lengths[high], lengths[low])
                if total == room:
                    break
            low += 1
    return pair


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns (times used, lengths in one sequence) that hold every document of the histogram."""
    left = Counter({length: count for length, count in histogram.items() if count})
    lengths = sorted(left)
    if lengths and not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    patterns = []
    while lengths:
        gap, chosen = capacity, []
        free = left.copy()
        at = len(lengths) - 1
        while at >= 0:
            length = lengths[at]
            if free[length] > 0 and length <= gap:
                chosen.append(length)
                free[length] -= 1
                gap -= length
            at = min(at, bisect_right(lengths, gap) - 1)
            if at >= 0 and free[lengths[at]] <= 0:
                at -= 1
        if gap and len(chosen) > 1 and (pair := _tighter_pair(lengths, free, chosen[-1], gap + chosen[-1])):
            chosen[-1:] = pair
        uses = Counter(chosen)
        times = min(left[length] // n for length, n in uses.items())
        patterns.append((times, chosen))
        for length, n in uses.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
                lengths.remove(length)
    return patterns


def _places(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, last rank, first sequence, uses in a sequence, offset)."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for times, lengths in patterns:
        offset = 0
        for length, uses in Counter(lengths).items():
            rows.append((length, taken[length], taken[length] + uses * times - 1, sequence, uses, offset))
            taken[length] += uses * times
            offset += uses * length
        sequence += times
    return rows


def pack(rows: DataFrame, length: Column, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row a ``sequence_id`` and an ``offset`` so that sequences fill without gaps.

    Returns ``row`` (all input columns, whatever their names), ``sequence_id`` and ``offset``.
    Lengths must lie between 1 and ``capacity``; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    tagged = materialize(
        rows.select(F.struct("*").alias("row"), length.cast("long").alias("length"), F.monotonically_increasing_id().alias("tag")),
        "pieces",
    )
    histogram = {r["length"]: r["count"] for r in tagged.groupBy("length").count().collect()}  # at most `capacity` rows
    places = spark.createDataFrame(
        _places(plan_patterns(histogram, capacity)),
        "length long, first long, last long, first_sequence long, uses long, first_offset long",
    )
    # Ranks among rows of equal length: one length may hold a third of all rows, so it is
    # numbered in slices, and the slices' sizes give each its first rank.
    slices = tagged.withColumn("slice", F.pmod(F.xxhash64("tag"), F.lit(shuffle_partitions(spark))))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.groupBy("length", "slice").count().select(
        "length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead")
    )
    numbered = slices.withColumn("place", F.row_number().over(Window.partitionBy("length", "slice").orderBy("tag")) - 1)
    ranked = numbered.join(starts, ["length", "slice"]).select("row", "length", (F.col("ahead") + F.col("place")).alias("rank"))
    turn = F.col("rank") - F.col("first")
    # The plan's size follows the number of distinct lengths, not of rows.
    return ranked.join(F.broadcast(places), (ranked["length"] == places["length"]) & F.col("rank").between(F.col("first"), F.col("last"))).select(
        "row",
        (F.col("first_sequence") + F.floor(turn / F.col("uses"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + turn % F.col("uses") * places["length"]).cast("long").alias("offset"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their place in the training sequences and a checksum of their ids."""
    pieces = cut_into_pieces(read_table(spark, data_dir, "documents"), tokenizer)
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(summed, F.col("length")).select("row.*", "sequence_id", "offset")
