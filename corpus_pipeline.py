"""Prepares the documents of a corpus for language-model training, stage by stage.

Each stage takes what its predecessor kept, written as Parquet, and works on all of it. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.exact_dedup import mark_duplicates, text_digest
from cardrisk.llm.language_id import UNDETERMINED, add_language, train_language_model
from cardrisk.llm.near_duplicates import similar_documents
from cardrisk.llm.packing import cut_into_pieces, pack
from cardrisk.llm.repeated_passages import remove_repeated
from cardrisk.session import materialize, work_dir
from cardrisk.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without a letter go."""
    model = train_language_model(docs)
    return add_language(docs, model).where(F.col("lang_pred") != UNDETERMINED).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, letter case aside: the one with the largest id."""
    return mark_duplicates(docs, text_digest(F.col("text")), F.col("doc_id")).where("kept").select("row.*")


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8 or more): the one with the smallest id."""
    # Ids may be missing or repeated, so rows get keys of their own; written, because keys may change when lost rows are read anew.
    keyed = materialize(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    groups = similar_documents(keyed.select(F.col("key").alias("doc_id"), "row.text"), size=5, percent=80)
    ranked = groups.select(F.col("doc_id").alias("key"), "component_id").join(keyed.select("key", "row.doc_id"), "key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    kept = ranked.groupBy("component_id").agg(first).select("first.key")
    return keyed.join(kept, "key", "left_semi").select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; those left empty go."""
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")  # a cut may part a character
    left = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(whole)
    cut = remove_repeated(docs).select("row", left.alias("left")).where(F.trim("left") != "")
    changed = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return cut.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their place in the training sequences."""
    return pack(cut_into_pieces(docs), F.col("length")).select("row.*", "sequence_id", "offset")


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate join", dissimilar_texts),
    ("repeated passages", without_repeated_passages),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
