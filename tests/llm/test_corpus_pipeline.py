"""The corpus pipeline, stage by stage and as a whole."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_their_decisions_take_effect(spark, sf0001, odd, tmp_path, table):
    folder = {"sf0.001": sf0001, "odd": odd}[table]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, counts = [(f.name, f.dataType) for f in docs.schema], [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if stage is not corpus_pipeline.training_sequences:
            assert [f[0] for f in schema] == docs.columns
            counts.append(docs.count())
            texts = [r.text for r in docs.collect()]
            if number in (1, 2):
                assert len({text.encode().lower() for text in texts}) == len(texts)
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert docs.select("doc_id").distinct().count() == counts[-1]


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    # Made up for the test: each letter stands for a text of 60 words of its own.
    text = {letter: " ".join(f"{letter}{k}" for k in range(60)) for letter in "abcdef"}
    rows = [
        (None, text["a"]), (None, text["b"]), (7, text["c"]), (7, text["d"]), (3, text["d"] + " more"),
        (None, text["e"]), (9, text["e"] + " more"), (8, text["e"] + " else"), (None, text["f"]), (None, text["f"] + " more"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.dissimilar_texts(spark, docs, "").collect()]
    last = [row for row in kept if row[1].startswith("f0 ")]
    assert len(last) == 1 and last[0] in rows
    assert sorted(set(kept) - set(last), key=str) == sorted([rows[0], rows[1], rows[2], rows[4], rows[7]], key=str)
    assert len(kept) == 6


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
