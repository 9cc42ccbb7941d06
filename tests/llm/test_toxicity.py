"""Toxicity: held-out quality, misspellings and unusual texts."""

import numpy as np
from pyspark.sql import functions as F

from cardrisk.llm.toxicity import add_toxicity, document_toxicity, fit_toxicity_model


def test_held_out_documents(spark, sf001):
    root = sf001[: -len("sf0.01")] + "sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    toxic = rows[rows.toxic == 1]
    assert (toxic.predicted == 1).mean() > 0.8
    assert rows[rows.predicted == 1].toxic.mean() > 0.8
    assert (rows.score.between(0, 1)).all() and ((rows.score >= 0.3) == (rows.predicted == 1)).all()


def small_model():
    # Made-up sentences with one mild insult, for the test only.
    random = np.random.default_rng(3)
    words = [f"word{n}" for n in range(40)]
    texts = [" ".join(random.choice(words, 12)) for _ in range(600)]
    toxic = [int(n % 4 == 0) for n in range(600)]
    return fit_toxicity_model([f"{text} blockhead" if bad else text for text, bad in zip(texts, toxic, strict=True)], toxic)


def test_misspellings_share_the_insult_s_vectors():
    model = small_model()
    memory = model.memory()
    clean, insult, misspelt = (model.score(f"word1 word2 word3 {word}", memory) for word in ("word4", "Blockhead!", "blokhead"))
    assert clean < 0.3 < misspelt <= insult


def test_odd_rows_keep_their_columns(spark):
    rows = spark.createDataFrame([(None,), ("",), ("%% --",), ("word1 " * 100_000,)], "text string").withColumn("score", F.lit("own"))
    found = add_toxicity(rows, small_model()).collect()
    assert len(found) == 4 and {r.row.score for r in found} == {"own"}
    assert all(0 <= r.score <= 1 for r in found)


def test_one_class_or_no_rows_give_a_constant():
    assert fit_toxicity_model([], []).score("word", fit_toxicity_model([], []).memory()) == 0.5
    model = fit_toxicity_model(["a b"] * 9, [0] * 9)
    assert model.score("a b", model.memory()) < 0.3
