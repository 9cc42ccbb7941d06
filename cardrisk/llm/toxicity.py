"""Toxicity scores from averaged subword embeddings.

A word is the average of its character n-gram vectors, so a misspelt insult lies close to
the right spelling. A document is the average of its different words, scaled by the root of
their number so that long texts keep their evidence, and a linear softmax judges it. Vectors
and softmax are trained together on labels of whole documents.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.learning import is_held_out, sample_bound, sample_order
from cardrisk.llm.vocabulary import WordMemory
from cardrisk.sources.tables import read_table

BUCKETS = 1 << 18
#: Marks around a word that don't belong to it.
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
#: Labelled documents that the model is fitted on, at most; their whole texts are used.
TRAINING_ROWS = 4000
THRESHOLD = 0.3


def word_grams(word: str) -> list[int]:
    """Hash buckets of a word and its 3- to 6-character sequences, its ends marked."""
    marked = f"<{EDGES.sub('', word)}>"
    parts = [marked, *(marked[i : i + n] for n in (3, 4, 5, 6) for i in range(len(marked) - n + 1))]
    return [crc32(part.encode("utf-8", "replace")) % BUCKETS for part in parts]


@dataclass
class ToxicityModel:
    gram_scores: np.ndarray  # each n-gram vector's share in the softmax's log-odds
    slope: float = 1.0
    bias: float = 0.0

    def memory(self) -> WordMemory:
        """Scores of words seen before."""
        scores = self.gram_scores.tolist()

        def encode(words: list[str]) -> Iterator[bytes]:
            for word in words:
                grams = word_grams(word)
                yield np.float32(sum(map(scores.__getitem__, grams)) / len(grams)).tobytes()

        return WordMemory(encode)

    def score(self, text: str | None, memory: WordMemory) -> float:
        """Probability of label 1; a text without words has the one of no evidence."""
        words = np.sort(np.frombuffer(memory.join(document_words(text)), "f4"))
        evidence = words.sum(dtype="f8") / max(1, len(words)) ** 0.5
        return float(_sigmoid(self.slope * evidence + self.bias))


def document_words(text: str | None) -> list[str]:
    return list({sys.intern(EDGES.sub("", word)) for word in (text or "").lower().split()})


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one after the other."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())


class _Bags:
    """Documents as bags of words, and words as bags of n-grams, in flat arrays."""

    def __init__(self, documents: list[list[str]]):
        codes: dict[str, int] = {}
        self.words = np.array([codes.setdefault(word, len(codes)) for words in documents for word in words])
        self.sizes = np.array([len(words) for words in documents])
        self.starts = np.cumsum(self.sizes) - self.sizes
        grams = [word_grams(word) for word in codes]
        self.gram_sizes = np.array([len(x) for x in grams])
        self.gram_starts = np.cumsum(self.gram_sizes) - self.gram_sizes
        self.grams = np.concatenate([np.array(x) for x in grams])

    def evidence(self, gram_scores: np.ndarray) -> np.ndarray:
        by_word = np.add.reduceat(gram_scores[self.grams], self.gram_starts) / self.gram_sizes
        return np.add.reduceat(by_word[self.words], self.starts) / self.sizes**0.5

    def gradient(self, error: np.ndarray) -> np.ndarray:
        """By n-gram, from the error of each document."""
        by_word = np.bincount(self.words, np.repeat(error / self.sizes**0.5, self.sizes), len(self.gram_sizes))
        return np.bincount(self.grams, np.repeat(by_word / self.gram_sizes, self.gram_sizes), BUCKETS).astype("f4")

    def log_odds(self, target: np.ndarray, least_z: float = 3.0) -> np.ndarray:
        """Log-odds of toxic documents by n-gram; 0 where chance may explain them."""
        toxic, clean = np.full(BUCKETS, 0.5), np.full(BUCKETS, 0.5)
        for document, (start, size) in enumerate(zip(self.starts, self.sizes, strict=True)):
            words = self.words[start : start + size]
            found = np.unique(self.grams[_spans(self.gram_starts[words], self.gram_sizes[words])])
            (toxic if target[document] else clean)[found] += 1
        odds = np.log(toxic / clean) - np.log((target.sum() + 1) / (len(target) - target.sum() + 1))
        return np.where(np.abs(odds) >= least_z * np.sqrt(1 / toxic + 1 / clean), odds, 0)


def fit_toxicity_model(
    texts: list[str], toxic: list[int], width: int = 8, rounds: int = 60, rate: float = 0.1, shrink: float = 2e-5, seed: int = 7
) -> ToxicityModel:
    """Train n-gram vectors and softmax jointly; every fifth document only calibrates the result.

    Words of fewer than five documents are left out, as they would be learned by heart. The
    vectors start along the n-grams' log-odds.
    """
    documents = [document_words(text) for text in texts]
    target = np.array(toxic, "f8")
    aside = np.arange(len(documents)) % 5 == 4
    counts = Counter(word for words, out in zip(documents, aside, strict=True) if not out for word in words)
    learned = [[w for w in words if counts[w] >= 5] or [""] for words, out in zip(documents, aside, strict=True) if not out]
    if not learned or not 0 < target[~aside].sum() < (~aside).sum():
        return ToxicityModel(np.zeros(BUCKETS, "f4"), bias=float(10 * target.mean() - 5) if len(target) else 0.0)
    bags, goal = _Bags(learned), target[~aside]

    random = np.random.default_rng(seed)
    toxic_weights = random.normal(0, 0.5, width).astype("f4")
    softmax = np.stack([-toxic_weights, toxic_weights])
    direction = softmax[1] - softmax[0]
    vectors = random.normal(0, 0.01, (BUCKETS, width)) + 3 * bags.log_odds(goal)[:, None] * direction / (direction @ direction)
    vectors, bias = vectors.astype("f4"), -2.0
    vector_squares, softmax_squares, bias_squares = np.full((BUCKETS, width), 1e-10, "f4"), 1e-8, 1e-8
    for _ in range(rounds):
        direction = softmax[1] - softmax[0]
        error = (_sigmoid(bags.evidence(vectors @ direction) + bias) - goal) / len(goal)
        by_gram = bags.gradient(error)
        softmax_gradient = np.outer([-1, 1], by_gram @ vectors)
        vector_gradient = by_gram[:, None] * direction + np.float32(shrink) * vectors
        vector_squares += vector_gradient**2
        vectors -= np.float32(rate) * vector_gradient / np.sqrt(vector_squares)
        softmax_squares += (softmax_gradient**2).sum()
        softmax -= 0.1 * rate * softmax_gradient / softmax_squares**0.5
        bias_squares += error.sum() ** 2
        bias -= rate * error.sum() / bias_squares**0.5
    model = ToxicityModel((vectors @ (softmax[1] - softmax[0])).astype("f4"), bias=bias)
    if 0 < target[aside].sum() < aside.sum():
        memory = model.memory()
        scores = [model.score(text, memory) for text, out in zip(texts, aside, strict=True) if out]
        odds = np.log(np.clip(scores, 1e-12, 1 - 1e-12)) - np.log1p(-np.clip(scores, 1e-12, 1 - 1e-12))
        slope, shift = _calibrate(odds, target[aside])
        model.slope, model.bias = slope, slope * bias + shift
    return model


def _calibrate(odds: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make the log-odds honest on documents not learned from."""
    x = np.stack([odds, np.ones_like(odds)])
    found = np.array([1.0, 0.0])
    for _ in range(30):
        chance = _sigmoid(found @ x)
        hessian = (x * chance * (1 - chance)) @ x.T + 0.1 * np.eye(2)
        found -= np.linalg.solve(hessian, x @ (chance - target) + 0.1 * (found - [1, 0]))
    return max(float(found[0]), 0.05), float(found[1])


def train_toxicity_model(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents that are not held out."""
    key = F.col("doc_id")
    usable = labels.where(F.col("toxic").isNotNull() & ~is_held_out(key)).select("doc_id", F.col("toxic").cast("int"))
    bound = sample_bound(usable, key, max_rows)
    if bound is None:
        return fit_toxicity_model([], [])
    chosen = sample_order(key) <= bound
    sample = documents.where(chosen).select("doc_id", "text").join(usable.where(chosen), "doc_id").limit(max_rows).toPandas()
    sample = sample.fillna({"text": ""}).sort_values(["doc_id", "text", "toxic"])
    return fit_toxicity_model(sample["text"].tolist(), sample["toxic"].tolist())


def add_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole ``text``.

    Returns ``row`` (all input columns, whatever their names), ``score`` and ``predicted``.
    Null and empty texts get the score of a text without words.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)  # one number per bucket, whatever the corpus

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory = sent.value.memory()
        for texts in batches:
            yield pd.Series([sent.value.score(text, memory) for text in texts], dtype="float64")

    scored = documents.select(F.struct("*").alias("row"), score("text").alias("score"))
    return scored.select("row", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = add_toxicity(documents, train_toxicity_model(documents, read_table(spark, data_dir, "labels")))
    return scored.select("row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "score", "predicted")
