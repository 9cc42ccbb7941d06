"""Encoding against the sentencepiece library, for merge and unigram models."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from cardrisk.llm.sentencepiece_transducer import PieceTransducer, document_pieces, encode_texts, read_definition

ALPHABET = st.text(alphabet="abcdeghinorstuTHE .,!'\n\té漢\U0001f600́", max_size=40)


@pytest.fixture(scope="module")
def merges():
    definition = read_definition()
    return PieceTransducer(definition), sentencepiece.SentencePieceProcessor(model_proto=definition)


def unigram_definition():
    """A small unigram model written by hand for the test."""
    model = proto.ModelProto()
    model.trainer_spec.model_type = 1
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)] + [(f"<0x{n:02X}>", 0, 6) for n in range(256)]
    pieces += [("▁", -2.5, 1), ("▁th", -3.1, 1), ("the", -3.3, 1), ("▁the", -3.0, 1), ("er", -3.9, 1), ("he", -4.2, 1)]
    pieces += [(letter, -5 - n / 7, 1) for n, letter in enumerate("abcdeghinorstu")]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    return model.SerializeToString()


@settings(max_examples=300, deadline=None)
@given(text=ALPHABET)
def test_merge_model_matches_the_library(merges, text):
    transducer, library = merges
    assert transducer.encode(text).tolist() == library.encode(text)
    assert transducer.decode(transducer.encode(text)) == text


UNIGRAM = unigram_definition()


@settings(max_examples=300, deadline=None)
@given(text=ALPHABET)
def test_unigram_model_matches_the_library(text):
    library = sentencepiece.SentencePieceProcessor(model_proto=UNIGRAM)
    assert PieceTransducer(UNIGRAM).encode(text).tolist() == library.encode(text)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_documents(spark, sf0001, odd, merges, table):
    folder = {"sf0.001": sf0001, "odd": odd}[table]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_pieces(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == merges[1].encode(texts[row.doc_id]) and row.n_ids == len(row.ids) and row.round_trip


def test_clashing_columns_nulls_and_empty_table(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a " * 50_000,)], "text string").withColumn("ids", F.lit("own"))
    found = encode_texts(rows, read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))).collect()
    assert [len(r.ids) for r in found] == [0, 0, 50_001] and {r.row.ids for r in found} == {"own"}
    assert encode_texts(rows.limit(0), read_definition()).count() == 0
