"""Language identification: held-out accuracy and unusual texts."""

import pyarrow as pa
import pytest

from cardrisk.llm.language_id import add_language, document_languages, fit_language_model, single_texts, train_language_model


def test_held_out_documents_are_recognised(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, sf001).collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and len(held_out) > 150
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows)


def test_documents_with_gaps(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    for row in document_languages(spark, odd).collect():
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in texts[row.doc_id] or ""))


@pytest.fixture(scope="module")
def model():
    # Made up for the test.
    return fit_language_model(["the cat and the dog"] * 20 + ["der Hund und die Katze"] * 20, ["en"] * 20 + ["de"] * 20)


@pytest.mark.parametrize("text", [None, "", " \n", "123 _ %%", "٣", "½ ²", "①"])
def test_texts_without_letters_are_undetermined(model, text):
    assert model.predict(text) == ("und", 0.0)


def test_short_long_and_clashing_input(spark, model):
    rows = spark.createDataFrame([("the dog", "own"), ("und die " * 50_000, "own"), ("x", "own")], "text string, score string")
    found = add_language(rows, model).collect()
    assert [r.lang_pred for r in found[:2]] == ["en", "de"]
    assert {r.row.score for r in found} == {"own"}


def test_without_labelled_rows_nothing_is_determined(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert train_language_model(empty).predict("some text") == ("und", 0.0)
    assert add_language(empty, train_language_model(empty)).count() == 0


def test_rare_languages_are_learned_and_all_documents_counted(spark):
    # Made up for the test.
    rows = [(k, "the cat and the dog", "en") for k in range(3000)] + [(k, "kissa ja koira", "fi") for k in range(3000, 3008)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_rows=40)
    assert model.languages == ["en", "fi"] and model.predict("koira ja kissa")[0] == "fi"
    assert model.idf.max() > 7  # of n-grams in none of some 2,250 documents


def test_texts_of_a_batch_are_read_one_at_a_time():
    texts = single_texts(pa.array(["eins", None, "zwei"]))
    assert iter(texts) is texts and list(texts) == ["eins", None, "zwei"]
