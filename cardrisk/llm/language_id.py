"""Language identification by sparse logistic regression on character n-grams.

TF-IDF weights of hashed character n-grams feed a multinomial logistic regression. It is
trained row by row with the follow-the-regularised-leader rule, whose L1 and L2 penalties
leave most weights at zero, and a temperature fitted on documents set aside makes its
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.learning import is_held_out, sample_order
from cardrisk.sources.tables import read_table

BUCKET_BITS = 16
#: Documents that the model is fitted on, about; their whole texts are used.
TRAINING_ROWS = 4000
#: Documents of each language that are used at least, if there are so many.
LEAST_ROWS = 20
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; numbers in a circle or above the line are none."""
    return text.isalpha() or any(map(str.isalpha, text))


def gram_buckets(text: str) -> np.ndarray:
    """Hash buckets of all 1-, 2- and 3-character sequences, letter case folded."""
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    one = code * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
    return np.concatenate([one, two, three]) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray  # by bucket
    weights: np.ndarray  # language x bucket
    temperature: float = 1.0

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        mass = self.idf[buckets]
        return np.array([mass @ row[buckets] for row in self.weights], "f8") / mass.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; texts without a letter are undetermined with score 0."""
        if not text or not has_letter(text) or not self.languages:
            return UNDETERMINED, 0.0
        chance = _softmax(self.logits(gram_buckets(text)) / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max())
    return shifted / shifted.sum()


def fit_language_model(
    texts: list[str], languages: list[str], rate: float = 1.0, smoothing: float = 0.01,
    l1: float = 2e-4, l2: float = 1e-4, passes: int = 3, frequencies: tuple[int, np.ndarray] | None = None,
) -> LanguageModel:
    """Fit on labelled texts; a fifth of each language is set aside for the temperature.

    ``frequencies`` has the number of texts in the corpus and of those with each bucket; without
    it, the given texts are counted.
    """
    rows = [(gram_buckets(text), language) for text, language in zip(texts, languages, strict=True) if has_letter(text)]
    names, size = sorted({language for _, language in rows}), 1 << BUCKET_BITS
    seen = np.zeros(size)
    counted = []
    for buckets, language in rows:
        found, counts = np.unique(buckets, return_counts=True)
        seen[found] += 1
        counted.append((found, counts, names.index(language)))
    total, seen = frequencies or (len(rows), seen)
    idf = np.log((1 + total) / (1 + seen)) + 1
    aside, learned, met = [], [], [0] * len(names)
    for row in counted:
        met[row[2]] += 1
        (learned if met[row[2]] % 5 else aside).append(row)

    gradient_sum, square_sum = np.zeros((len(names), size)), np.zeros((len(names), size))

    def current(found: np.ndarray) -> np.ndarray:
        z = gradient_sum[:, found]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((smoothing + np.sqrt(square_sum[:, found])) / rate + l2)

    for _ in range(passes):
        for found, counts, label in learned:
            x = counts * idf[found]
            x /= x.sum()
            weights = current(found)
            error = _softmax(weights @ x)
            error[label] -= 1
            gradient = error[:, None] * x
            before = square_sum[:, found]
            after = before + gradient**2
            gradient_sum[:, found] += gradient - (np.sqrt(after) - np.sqrt(before)) / rate * weights
            square_sum[:, found] = after
    model = LanguageModel(names, idf.astype("f4"), current(np.arange(size)).astype("f4"))
    if aside:
        logits = [(np.array([counts * model.idf[found] @ row[found] for row in model.weights]) / (counts @ model.idf[found]), label) for found, counts, label in aside]
        loss = lambda t: -sum(np.log(max(_softmax(x / t)[label], 1e-12)) for x, label in logits)
        model.temperature = float(min(np.geomspace(0.05, 20, 61), key=loss))
    return model


def single_texts(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column one after the other, so that only one is held as a Python string."""
    return (text.as_py() for text in column)


def document_frequencies(documents: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts with a letter, and of those that have each bucket."""
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, "i8")  # the last one counts texts
        for batch in batches:
            for text in single_texts(batch.column("text")):
                if has_letter(text):
                    has = np.zeros(size + 1, bool)
                    has[gram_buckets(text)] = has[size] = True
                    seen += has
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": found, "seen": seen[found]})

    summed = documents.select("text").mapInArrow(count, "bucket long, seen long").groupBy("bucket").agg(F.sum("seen").alias("seen")).toPandas()
    seen = np.zeros(size + 1)
    seen[summed["bucket"].to_numpy("i8")] = summed["seen"].to_numpy("i8")
    return int(seen[size]), seen[:size]


def train_language_model(documents: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on documents that name their language and are not held out.

    All of them count for the document frequencies. The weights are fitted on about ``max_rows``,
    as many of each language as there are, up to an equal share.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id")))
    usable = usable.select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in usable.where(F.col("text").rlike(r"\p{L}")).groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, 0)))
    share = max(LEAST_ROWS, max_rows // len(sizes))
    parts = F.create_map(*(F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, share / size))))
    place = F.pmod(sample_order(F.struct("doc_id", "text")), F.lit(1 << 30)) / (1 << 30)
    sample = usable.where(place < parts[F.col("lang")]).toPandas().sort_values(["doc_id", "text"])
    return fit_language_model(sample["text"].tolist(), sample["lang"].tolist(), frequencies=document_frequencies(usable))


def add_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole ``text``.

    Returns ``row`` (all input columns, whatever their names), ``lang_pred`` and ``score``.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)  # 2^16 buckets, whatever the corpus

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [sent.value.predict(text) for text in single_texts(texts)]
            languages, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    return documents.select(F.struct("*").alias("row"), predict("text").alias("found")).select("row", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and confidence of every document."""
    documents = read_table(spark, data_dir, "documents")
    found = add_language(documents.select("doc_id", "text"), train_language_model(documents))
    return found.select("row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
