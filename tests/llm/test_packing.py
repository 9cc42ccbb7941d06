"""Packing: every piece has a place, sequences have no gaps, and ids match the tokenizer."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardrisk.llm.packing import cut_into_pieces, pack, packed_sequences, plan_patterns


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40), max_size=20))
def test_patterns_hold_every_document_once(histogram):
    placed = defaultdict(int)
    for times, lengths in plan_patterns(histogram, 32):
        assert times > 0 and sum(lengths) <= 32
        for length in lengths:
            placed[length] += times
    assert placed == histogram


def test_two_documents_replace_the_smallest_when_they_fit_tighter():
    assert plan_patterns({6: 1, 3: 1, 2: 2}, 10)[0] == (1, [6, 2, 2])


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for offset, length, sequence in rows:
        sequences[sequence].append((offset, length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_documents_are_packed_tightly(spark, sf0001, odd, table):
    folder = {"sf0.001": sf0001, "odd": odd}[table]
    rows = packed_sequences(spark, folder).collect()
    used = assert_gapless([(r.offset, r.length, r.sequence_id) for r in rows], 2048)
    tokens = sum(r.length for r in rows)
    assert used <= 1.02 * (tokens // 2048 + 1)
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = set()
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = np.array([*model.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            expected.add((row.doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == expected


def test_unusual_blanks_and_special_strings_encode_as_in_the_whole_text(spark):
    texts = ["a\tb\x1cc\x85d　e f", "I'm  it's\r\n<|endoftext|> x", " \n ", "é ̈x", "ΣΑΣ Σ", "Été, ÉTÉ! İX ½x x² Ж<|b> а́ Kelvin K ǅ", "<|endoftext|><|ENDOFTEXT|> a<b|c"]
    rows = cut_into_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == [*model.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]


def test_one_length_for_nearly_all_rows_and_clashing_names(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") < 2900, 7).otherwise(F.col("id") % 16 + 1).alias("length"), F.lit(1).alias("offset"))
    packed = pack(rows, F.col("length"), 16).collect()
    assert sorted(r.row.id for r in packed) == list(range(3000))
    assert_gapless([(r.offset, r.row.length, r.sequence_id) for r in packed], 16)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "length long"), F.col("length")).count() == 0


def test_word_memory_stays_within_its_bytes():
    from cardrisk.llm.vocabulary import WordMemory, kept_encoder

    memory = WordMemory(lambda words: (word.encode() for word in words), limit=50_000)
    for start in range(0, 5000, 50):
        words = ["often", *[str(n) for n in range(start, start + 50)]]
        assert memory.join(words) == "".join(words).encode() and memory.taken < 80_000
    assert "often" in memory
    first = kept_encoder("a", object)
    assert kept_encoder("a", object) is first and kept_encoder("b", object) is not first
