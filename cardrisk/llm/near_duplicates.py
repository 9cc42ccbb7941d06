"""Near duplicates by an exact Jaccard join on word n-grams, grouped into components.

1. Texts with the same n-grams form a class, and one text stands for it.
2. A text more than a tenth of whose n-grams occur in no other class cannot reach a
   similarity of 0.9 with any. A sample of the n-grams proves that for most texts.
3. For the rest, n-grams are ordered from rare to frequent. Two similar texts share one
   in their prefixes, so texts linked by prefix n-grams form the groups in which to look.
4. Within a group, each text gets a longer prefix if that is estimated to cost less: a
   prefix longer by m must share m more n-grams before the pair is compared in full.

Only links between different components are followed, so copies of one text never expand
into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.components import connected_components
from cardrisk.llm.vocabulary import WordMemory, kept_encoder
from cardrisk.session import materialize
from cardrisk.sources.tables import read_table

#: Texts that one task joins; larger groups are joined block against block.
GROUP_TEXTS = 2048
#: Longest extension of a prefix.
MOST_MATCHES = 12
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], "u8")


def _word_hashes() -> WordMemory:
    return kept_encoder("word hashes", lambda: WordMemory(lambda words: (xxhash.xxh3_64_digest(word) for word in words)))


def shingles(text: str | None, size: int = 3) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; A-Z folded, words split at ASCII white space.

    A text with fewer than ``size`` words has one n-gram, one without words has none.
    """
    words = np.frombuffer(_word_hashes().join((text or "").encode().lower().split()), "u8")
    if not len(words):
        return words.astype("i8")
    size = min(size, len(words))
    value = np.full(len(words) - size + 1, size, "u8")
    for k in range(size):
        value = (value ^ words[k : len(words) - size + 1 + k]) * _FACTORS[k % 3]
        value ^= value >> np.uint64(29)
    return np.unique((value * _FACTORS[3]).view("i8"))


def _least_shared(size, percent: int):
    """Fewest n-grams that a text of ``size`` shares with a similar one."""
    return -(-size * percent // 100)


class GroupJoin:
    """Joins the texts of one group; ``sets`` holds each text's n-gram hashes."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(x) for x in sets])
        self.ends = np.cumsum(self.sizes)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(count), "i8")
        rank[np.argsort(count, kind="stable")] = np.arange(len(count))
        order = np.lexsort((rank[code], owner))
        self.codes = code[order]  # each text's n-grams, rare ones first
        place = np.arange(len(owner)) - np.repeat(self.ends - self.sizes, self.sizes)
        # The extension with which an n-gram enters its text's prefix.
        matches = np.maximum(1, place + 1 - np.repeat(self.sizes - _least_shared(self.sizes, percent), self.sizes))
        listed = np.flatnonzero((matches <= MOST_MATCHES) & (count[self.codes] > 1))
        listed = listed[np.argsort(self.codes[listed], kind="stable")]
        self.owners, self.matches = owner[listed], matches[listed]
        self.starts = np.searchsorted(self.codes[listed], np.arange(len(count) + 1))
        self.parents = np.arange(len(sets))
        self.marked = np.zeros(len(count), bool)

    def _root(self, text: int) -> int:
        while self.parents[text] != text:
            self.parents[text] = self.parents[self.parents[text]]
            text = self.parents[text]
        return text

    def _candidates(self, text: int, codes: np.ndarray) -> np.ndarray:
        """Texts that share enough prefix n-grams, for the cheapest length of prefix."""
        size = len(codes)
        free = size - _least_shared(size, self.percent)
        most = max(1, min(MOST_MATCHES, _least_shared(_least_shared(size, self.percent), self.percent)))
        lengths = self.starts[codes[: free + most] + 1] - self.starts[codes[: free + most]]
        read = np.cumsum(lengths)[free:]  # list entries read for 1, 2, ... matches
        matches = 1 + int(np.argmin(read + size * read / np.arange(1, len(read) + 1) ** 2))
        prefix = codes[: free + matches]
        spans = [slice(self.starts[code], self.starts[code + 1]) for code in prefix if self.starts[code] < self.starts[code + 1]]
        if not spans:
            return np.zeros(0, "i8")
        owners = np.concatenate([self.owners[span][self.matches[span] <= matches] for span in spans])
        return np.flatnonzero(np.bincount(owners[owners > text], minlength=0) >= matches)

    def components(self) -> np.ndarray:
        """The first text of each text's component."""
        for text, end in enumerate(self.ends):
            codes = self.codes[end - self.sizes[text] : end]
            self.marked[codes] = True
            for other in self._candidates(text, codes):
                if self._root(text) != self._root(other):
                    shared = int(self.marked[self.codes[self.ends[other] - self.sizes[other] : self.ends[other]]].sum())
                    if 100 * shared >= self.percent * (len(codes) + self.sizes[other] - shared):
                        low, high = sorted((self._root(text), self._root(other)))
                        self.parents[high] = low
            self.marked[codes] = False
        return np.array([self._root(text) for text in range(len(self.parents))])


def _sampling(percent: int) -> int:
    """One in so many n-grams serves to rule out texts without partners.

    The share exceeds, by more than half, what similar texts may lack.
    """
    return max(1, 100 // (16 * (100 - percent) // 10 or 1))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """The arrays as one column."""
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, "i8"), *arrays])))


def _summaries(documents: DataFrame, size: int, sampling: int) -> DataFrame:
    """Per text the number of its n-grams, a 128-bit digest of them, and the sampled ones."""

    @F.arrow_udf("n_shingles long, digest_1 long, digest_2 long, sampled array<long>")
    def summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, digests, sampled = [], [], []
            for text in texts:  # only one is held as a Python string
                found = shingles(text.as_py(), size)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                sampled.append(found[found % sampling == 0])
            first, second = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()
            columns = [pa.array(sizes, pa.int64()), pa.array(first), pa.array(second), _lists(sampled)]
            yield pa.StructArray.from_arrays(columns, ["n_shingles", "digest_1", "digest_2", "sampled"])

    return documents.select("doc_id", summarise("text").alias("found")).select("doc_id", "found.*")


def _with_sets(documents: DataFrame, size: int) -> DataFrame:
    @F.arrow_udf("array<long>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _lists([shingles(text.as_py(), size) for text in texts])

    return documents.select(F.col("doc_id").alias("id"), sets("text").alias("shingles"))


def _missing_at_most(size: Column, percent: int) -> Column:
    return F.floor(size * (100 - percent) / 100)


def _prefix_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share an n-gram of their prefixes, as a star around each n-gram."""
    grams = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("gram"))
    frequency = grams.groupBy("gram").count().where("count > 1")
    ordered = grams.join(frequency, "gram").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("count", "gram"))).alias("shared"))
    # N-grams of one text alone come first and take their part of the prefix.
    length = _missing_at_most(F.col("size"), percent) + 1 - (F.col("size") - F.size("shared"))
    prefixes = materialize(
        ordered.where(length > 0).select("id", F.explode(F.slice("shared", F.lit(1), length.cast("int"))).alias("part")).select("id", "part.gram"),
        "prefixes",
    )
    centres = prefixes.groupBy("gram").agg(F.min("id").alias("centre"))
    return prefixes.join(centres, "gram").where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()


def _join_groups(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (star per component) between the similar texts of each group."""
    sizes = groups.groupBy("component").count()
    blocks = F.ceil(F.col("count") / GROUP_TEXTS)
    placed = groups.join(sizes, "component").select("id", "component", blocks.alias("blocks"))
    small = placed.where("blocks = 1")
    bundles = small.count() // GROUP_TEXTS + 1
    # Small groups share a task; a large one is split, and every two of its blocks meet.
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    large = placed.where("blocks > 1").select(
        "id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    dealt = small.select("id", F.pmod(F.xxhash64("component"), F.lit(bundles)).alias("group"), F.lit(-1).alias("low"), F.lit(-1).alias("high")).union(
        large.select("id", F.col("component"), F.least("own", "other"), F.greatest("own", "other"))
    )

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        first = GroupJoin(rows["shingles"].tolist(), percent).components()
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[first]})[first != np.arange(len(ids))]

    return dealt.join(sets, "id").groupBy("group", "low", "high").applyInPandas(join, "a long, b long")


def similar_documents(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Components of documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` has ``doc_id`` and ``text``; other columns are left out. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links. Texts without words
    are linked with nothing.
    """
    summaries = materialize(_summaries(documents.select(F.col("doc_id").cast("long"), "text"), size, _sampling(percent)), "summaries")
    digest = ["digest_1", "digest_2"]
    classes = materialize(
        summaries.where("n_shingles > 0").groupBy(*digest, "n_shingles").agg(F.min("doc_id").alias("id")), "classes"
    )
    alone = (
        summaries.select("digest_1", F.explode("sampled").alias("gram")).groupBy("gram")
        .agg(F.min("digest_1").alias("digest_1"), F.max("digest_1").alias("last")).where("digest_1 = last")
        .groupBy("digest_1").agg(F.count(F.lit(1)).alias("alone"))
    )
    # Written, so that its size is known: few ids are sent to the texts, which then needn't be shuffled.
    possible = materialize(
        classes.join(alone, "digest_1", "left")
        .where(F.coalesce("alone", F.lit(0)) <= _missing_at_most(F.col("n_shingles"), percent)).select(F.col("id").alias("doc_id")),
        "possible",
    )
    chosen = documents.select(F.col("doc_id").cast("long"), "text").join(possible, "doc_id", "left_semi")
    sets = materialize(_with_sets(chosen.dropDuplicates(["doc_id"]), size), "shingles")
    groups = connected_components(_prefix_links(sets, percent))
    components = connected_components(_join_groups(sets, groups, percent))
    named = materialize(
        classes.join(components, "id", "left").select(*digest, F.coalesce("component", "id").alias("component_id")), "classes"
    )
    return summaries.join(named, digest, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))
