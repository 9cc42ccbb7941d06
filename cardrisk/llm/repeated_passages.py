"""Removes passages that occur more than once anywhere in the corpus.

Every string of ``length`` bytes (a window) that starts at two places is removed from both.
Equal windows share an anchor, so runs of windows are compared by anchor only. Runs with the
same bytes repeat as a whole. Where one anchor has runs with different bytes, these are sorted
as suffixes (very many are first split into shorter runs that share more than the anchor), and the common prefixes of neighbours are derived from their Burrows-Wheeler
transform: extending known intervals backwards by one character, breadth first, yields the
prefixes in rising order of length, up to the length that counts as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.groups import join_seen, slice_of, slices_seen
from cardrisk.llm.windows import GRAM, gram_hashes, window_runs
from cardrisk.session import materialize
from cardrisk.sources.tables import read_table

PASSAGE_BYTES = 200
#: Text that is sorted together, about; more text makes more groups, not larger ones.
SORTED_BYTES = 160_000
#: Different runs of one anchor that are sorted together; more are split first.
ANCHOR_RUNS = 400
#: Windows of a run after the first, second and last split. All windows of a part share the bytes
#: between them; a part of one window has no different copies, so no group stays large.
SPLIT_WINDOWS = (28, 4, 1)
#: Ends each run in a sorted text; no UTF-8 text holds this byte.
END = 0xFF


def _suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` bytes at least."""
    size = len(data)
    padded = np.concatenate([data, np.zeros(8, "u1")]).astype("u8")
    key = np.zeros(size, "u8")
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + size]
    known = 8
    while True:
        order = np.argsort(key)
        ranks = np.empty(size, "u8")
        ranks[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        if known >= depth or int(ranks[order[-1]]) == size - 1:
            return order
        key = ranks << np.uint64(32)
        key[:-known] |= ranks[known:] + np.uint64(1)
        known *= 2


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """For every position whether its next ``length`` bytes, free of END, also start elsewhere."""
    order = _suffix_order(data, length + 1)
    size = len(data)
    before = data[order - 1]  # the transform
    symbols = np.unique(data[data != END])
    first = np.searchsorted(data[order], symbols)
    counts = np.zeros((len(symbols), size + 1), "i4")
    np.cumsum(before == symbols[:, None], axis=1, out=counts[:, 1:])
    # alike[n]: suffixes n - 1 and n are not yet known to differ. Where two differ after some
    # bytes, those with one more byte in front differ after one more.
    alike = np.ones(size + 1, bool)
    edges = np.append(first, [0, size, np.searchsorted(data[order], END)])
    alike[edges] = False
    edges = np.unique(edges)
    writer = np.zeros(size + 1, "i4")
    for _ in range(length - 1):
        edges = (first[:, None] + counts[:, edges]).ravel()
        edges = edges[alike[edges]]
        if not len(edges):
            break
        alike[edges] = False
        order_found = np.arange(len(edges), dtype="i4")
        writer[edges] = order_found
        edges = edges[writer[edges] == order_found]  # each once
    found = np.zeros(size, bool)
    found[order] = alike[:-1] | alike[1:]
    return found


def repeated_windows(data: np.ndarray, length: int) -> np.ndarray:
    """``repeated_starts``, sorting only text whose strings of ``4 * GRAM`` bytes all seem to recur."""
    found = np.zeros(len(data), bool)
    hashes = gram_hashes(data, 4 * GRAM)
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    recurs = np.zeros(len(hashes), bool)
    recurs[order[1:]] = same
    recurs[order[:-1]] |= same
    possible = np.flatnonzero(recurs[: len(data) - length + 1] & recurs[length - 4 * GRAM :])
    if len(possible):
        steps = np.bincount(possible, minlength=len(data) + 1) - np.bincount(possible + length, minlength=len(data) + 1)
        inside = np.cumsum(steps)[:-1] > 0
        kept = inside | np.append(False, inside[:-1])  # and a byte that ends each stretch
        repeated = np.zeros(len(data), bool)
        repeated[kept] = repeated_starts(np.where(inside, data, END).astype("u1")[kept], length)
        found[possible] = repeated[possible]
    return found


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view("i1"), [0]])))
    return edges[::2], edges[1::2] - 1


def _text_key() -> list[Column]:
    """Identifies a document even where ids repeat or are missing."""
    return [F.coalesce("doc_id", F.lit(-1)).alias("doc"), F.hash("text").alias("mark")]


def _find_runs(documents: DataFrame, length: int) -> DataFrame:
    def runs(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [window_runs(np.frombuffer((text.as_py() or "").encode(), "u1"), length) for text in part["text"]]
                sizes = [len(run[0]) for run in found]
                columns = [np.repeat(part[name].to_numpy(), sizes) for name in ("doc", "mark")]
                columns += [np.concatenate(values) for values in zip(*found, strict=True)]
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                    ["doc", "mark", "first", "last", "anchor", "content"],
                )

    schema = "doc long, mark int, first int, last int, anchor long, content long"
    return documents.select(*_text_key(), "text").mapInArrow(runs, schema)


def _sorted_apart(runs: DataFrame, length: int) -> DataFrame:
    """Repeated windows of runs that occur once (``n``), found by sorting all runs of each anchor as suffixes."""
    total = runs.agg(F.sum(F.length("bytes"))).first()[0] or 0
    groups = runs.withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(ceil(total / SORTED_BYTES) or 1)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(run + bytes([END]) for run in rows["bytes"]), "u1")
        repeated = repeated_windows(data, length)
        found, at = [], 0
        columns = [rows[name] for name in ("anchor", "content", "seen", "n")]
        for *key, n, size in zip(*columns, rows["bytes"].str.len(), strict=True):
            if n == 1:
                low, high = _spans(repeated[at : at + size - length + 1])
                found += [(*key, a, b) for a, b in zip(low, high, strict=True)]
            at += size + 1
        return pd.DataFrame(found, columns=["anchor", "content", "seen", "low", "high"])

    return groups.groupBy("group").applyInPandas(search, "anchor long, content long, seen long, low int, high int")


def _with_place(runs: DataFrame, length: int) -> DataFrame:
    """Adds ``place``, where the anchor starts in ``bytes``; it is the same in equal windows."""

    @F.pandas_udf("int")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for anchors, runs in batches:
            found = []
            for anchor, run in zip(anchors, runs, strict=True):
                last = len(run) - length
                grams = gram_hashes(np.frombuffer(run, "u1")[last:], GRAM) >> np.uint64(32)
                found.append(last + int(np.argmax(grams == (anchor >> 32) % (1 << 32))))
            yield pd.Series(found, dtype="i4")

    return runs.withColumn("place", place("anchor", "bytes"))


def _split_apart(runs: DataFrame, length: int, widths: tuple[int, ...] = SPLIT_WINDOWS) -> DataFrame:
    """The same for anchors with very many runs.

    A run is split by the distance of its windows from the anchor, ``widths[0]`` distances to a
    part. Equal windows have equal distances, and so equal bytes common to all windows of their
    parts. These bytes replace the anchor, and the search begins again.
    """
    width = widths[0]
    last = F.length("bytes") - length
    nearest, farthest = F.greatest(F.col("place") - last, F.lit(0)), F.col("place")
    part = F.explode(F.sequence(F.floor(nearest / width), F.floor(farthest / width)).cast("array<int>"))
    from_anchor = F.col("place") - F.col("part") * width
    run = F.struct("anchor", "content", "seen", "n").alias("run")
    parts = runs.select(run, "place", "bytes", part.alias("part")).select(
        "*", from_anchor.alias("common"),
        F.greatest(from_anchor - (width - 1), F.lit(0)).alias("low"), F.least(from_anchor, last).alias("high"),
    ).select(
        "run", "low", (F.col("place") - F.col("low")).alias("place"),
        F.xxhash64("run.anchor", "part", F.substring("bytes", F.col("common") + 1, F.lit(length - width + 1))).alias("anchor"),
        F.substring("bytes", F.col("low") + 1, F.col("high") - F.col("low") + length).alias("bytes"),
    )
    parts = materialize(
        parts.select("*", F.xxhash64("bytes").alias("content"), slice_of(F.col("run.content")).alias("slice")), "parts"
    )
    different = parts.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), slices_seen().alias("seen"), F.first("place").alias("place"), F.first("bytes").alias("bytes")
    )
    found = different.where("n > 1").select(
        "anchor", "content", "seen", F.lit(0).alias("low"), (F.length("bytes") - length).alias("high")
    )
    if len(widths) > 1:
        sizes = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1")
        mixed = materialize(different.join(sizes, "anchor"), "parts")
        found = found.union(_sorted_apart(mixed.where(F.col("runs") <= ANCHOR_RUNS), length))
        crowded = mixed.where(F.col("runs") > ANCHOR_RUNS)
        if not crowded.isEmpty():
            found = found.union(_split_apart(crowded, length, widths[1:]))
    found = found.withColumnsRenamed({"low": "from", "high": "to"})
    return join_seen(parts, found, ["anchor", "content"]).where("run.n = 1").select(
        "run.anchor", "run.content", "run.seen", (F.col("low") + F.col("from")).alias("low"), (F.col("low") + F.col("to")).alias("high")
    )


def find_repeated(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Windows of ``text`` that start at two places or more, as spans of starts.

    Returns one row per document that has any: ``doc`` and ``mark`` (see ``_text_key``) and
    the arrays ``first`` and ``last``.
    """
    runs = materialize(_find_runs(documents, length), "runs")
    sliced = runs.withColumn("slice", slice_of(F.xxhash64("doc", "mark")))
    anchors = sliced.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b"), slices_seen().alias("seen")
    )
    repeated = anchors.where("n > 1").select("anchor", "seen", (F.col("a") != F.col("b")).alias("differ"))
    shared = materialize(join_seen(sliced, repeated, ["anchor"]), "runs")
    contents = materialize(
        shared.groupBy("anchor", "content", "differ").agg(
            F.count(F.lit(1)).alias("n"), slices_seen().alias("seen"), F.min(F.struct("doc", "mark", "first", "last")).alias("place")
        ),
        "contents",
    )
    whole = contents.where("n > 1").select("anchor", "content", "seen", F.lit(0).alias("low"), (F.col("place.last") - F.col("place.first")).alias("high"))

    differ = contents.where("differ")
    crowded = differ.groupBy("anchor").agg((F.count(F.lit(1)) > ANCHOR_RUNS).alias("crowded"))
    wanted = differ.join(crowded, "anchor").groupBy("place.doc", "place.mark").agg(
        F.collect_list(F.struct("anchor", "content", "seen", "crowded", "n", "place.first", "place.last")).alias("wanted")
    )
    texts = documents.select(*_text_key(), F.encode("text", "UTF-8").alias("bytes")).join(wanted, ["doc", "mark"]).select(
        "bytes", F.explode("wanted").alias("run")
    )
    apart = materialize(
        texts.select(
            "run.*", F.substring("bytes", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + length).alias("bytes")
        ),
        "runs",
    )
    found = whole.union(_sorted_apart(apart.where("not crowded"), length))
    if not apart.where("crowded").isEmpty():
        found = found.union(_split_apart(_with_place(apart.where("crowded"), length), length))
    verdicts = materialize(
        found.groupBy("anchor", "content").agg(F.first("seen").alias("seen"), F.collect_list(F.struct("low", "high")).alias("spans")),
        "spans",
    )
    spans = join_seen(shared, verdicts, ["anchor", "content"]).select("doc", "mark", "first", F.explode("spans").alias("span"))
    return spans.groupBy("doc", "mark").agg(
        F.collect_list(F.struct((F.col("first") + F.col("span.low")).alias("first"), (F.col("first") + F.col("span.high")).alias("last"))).alias("spans")
    ).select("doc", "mark", "spans.first", "spans.last")


def remove_repeated(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Cut every repeated passage of ``length`` bytes or more out of ``text``, wherever it occurs.

    Returns ``row`` (all input columns, whatever their names), ``kept`` (the remaining bytes;
    a cut may part a character), ``n_bytes``, ``n_removed`` and ``n_spans``. Null and shorter
    texts stay as they are; of repeated rows, each counts as an occurrence.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for text, first, last in zip(*columns, strict=True):
                data = np.frombuffer((text or "").encode(), "u1")
                if first is None:
                    rows.append((data.tobytes(), len(data), 0, 0))
                    continue
                steps = np.bincount(first, minlength=len(data) + 1) - np.bincount(last + length, minlength=len(data) + 1)
                removed = np.cumsum(steps)[:-1] > 0
                rows.append((data[~removed].tobytes(), len(data), int(removed.sum()), len(_spans(removed)[0])))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # Otherwise a filter on the result would be moved below the cut and cut every text twice.
    cut = cut.asNondeterministic()
    keyed = documents.select(F.struct("*").alias("row"), *_text_key())
    joined = keyed.join(find_repeated(documents.select("doc_id", "text"), length), ["doc", "mark"], "left")
    return joined.select("row", cut("row.text", "first", "last").alias("found")).select("row", "found.*")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document as repeated, and a digest of what remains."""
    removed = remove_repeated(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return removed.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
