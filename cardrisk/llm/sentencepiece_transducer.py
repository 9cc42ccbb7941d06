"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

A model is compiled into three transducers. The normaliser writes blanks as the visible
blank and puts one before the text. The piece transducer turns strings into piece ids, each
at a cost. Byte fallback spells characters that no piece covers. Composed with an input they
give a lattice, and its shortest path in the tropical semiring (add along a path, take the
least over paths) is the encoding.

Unigram models charge each piece its negative score. For merge models (BPE) the cost lies
between neighbours: two pieces may follow each other, at cost 0, only if merging their
joined text yields just these two; every other pair costs infinity. One path stays finite,
and it is the one that merging the whole text would find.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.vocabulary import WordMemory, kept_encoder, tokenizer_file
from cardrisk.sources.tables import read_table

BLANK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
PART = re.compile(rf"\n|{BLANK}*[{LATIN}]+|{BLANK}*[^{LATIN}{BLANK}\n]+|{BLANK}+")
#: How much worse than the worst piece an uncovered character is in unigram models.
UNKNOWN_PENALTY = 10.0
#: Neighbouring pieces whose merge is remembered.
PAIRS = 1 << 16


class PieceTransducer:
    """A compiled model; ``encode`` and ``decode`` work on whole texts."""

    def __init__(self, definition: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto.FromString(definition)
        rules = model.normalizer_spec
        if model.trainer_spec.model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters and blanks as they are are supported")
        self.merges = model.trainer_spec.model_type == BPE
        self.prefix = BLANK if rules.add_dummy_prefix else ""
        self.ids = {piece.piece: n for n, piece in enumerate(model.pieces) if piece.type in (NORMAL, USER_DEFINED)}
        self.scores = {piece.piece: piece.score for piece in model.pieces if piece.piece in self.ids}
        self.bytes = {int(piece.piece[3:5], 16): n for n, piece in enumerate(model.pieces) if piece.type == BYTE}
        self.unknown = next(n for n, piece in enumerate(model.pieces) if piece.type == UNKNOWN)
        self.beginnings = {piece[:end] for piece in self.ids for end in range(1, len(piece))}
        self.longest = max(map(len, self.ids), default=1)
        self.unknown_cost = UNKNOWN_PENALTY - min(self.scores.values(), default=0)
        self.follows = lru_cache(maxsize=PAIRS)(self._follows)
        self.output = [
            b"" if piece.type == CONTROL else bytes([int(piece.piece[3:5], 16)]) if piece.type == BYTE
            else " ⁇ ".encode() if piece.type == UNKNOWN else piece.piece.replace(BLANK, " ").encode()
            for piece in model.pieces
        ]
        # Text falls into letters and other characters, each with the blanks before it, if no
        # piece goes beyond such a part. The shortest paths of the parts are independent.
        self.word = PART if all(map(PART.fullmatch, self.ids)) else re.compile(r".+", re.DOTALL)
        self.memory = WordMemory(lambda words: (np.array(self.shortest_path(word), "<i4").tobytes() for word in words))

    def _merged(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until no two form a piece."""
        parts, score = list(text), self.scores.get
        while True:
            best, at = None, 0
            for k in range(len(parts) - 1):
                own = score(parts[k] + parts[k + 1])
                if own is not None and (best is None or own > best):
                    best, at = own, k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _follows(self, last: str, piece: str) -> bool:
        return self._merged(last + piece) == ([last, piece] if last else [piece])

    def shortest_path(self, text: str) -> list[int]:
        """Ids on the cheapest path through the lattice of ``text``, already normalised."""
        path, pieces = self._free_path(text) if self.merges else self._cheapest_path(text), []
        while path:
            path, piece = path
            pieces.append(piece)
        ids = self.ids
        return [n for piece in reversed(pieces) for n in ((ids[piece],) if piece in ids else self._spell(piece))]

    def _cheapest_path(self, text: str) -> tuple:
        """Positions are settled cheapest first and, at equal cost, furthest first."""
        waiting: list[tuple] = [(0.0, 0, ())]
        settled = set()
        while True:
            cost, at, path = heappop(waiting)
            at = -at
            if at == len(text):
                return path
            if at in settled:
                continue
            settled.add(at)
            for end in range(at + 1, min(len(text), at + self.longest) + 1):
                piece = text[at:end]
                if piece in self.ids or end == at + 1:
                    own = -self.scores[piece] if piece in self.ids else self.unknown_cost
                    heappush(waiting, (cost + own, -end, (path, piece)))
                elif piece not in self.beginnings:
                    break

    def _free_path(self, text: str) -> tuple:
        """Every finite path costs nothing, so the states (position, last piece) need no order by
        cost; going on from the latest, longest piece first, soon reaches the end."""
        waiting: list[tuple] = [(0, "", ())]
        settled, size = set(), len(text)
        ids, beginnings, follows, longest = self.ids, self.beginnings, self.follows, self.longest
        while True:
            at, last, path = waiting.pop()
            if at == size:
                return path
            if (at, last) in settled:
                continue
            settled.add((at, last))
            for end in range(at + 1, min(size, at + longest) + 1):
                piece = text[at:end]
                if piece in ids or end == at + 1:
                    if follows(last, piece):
                        waiting.append((end, piece, (path, piece)))
                elif piece not in beginnings:
                    break

    def _spell(self, piece: str) -> list[int]:
        """Ids of a character that no piece covers."""
        return [self.bytes[byte] for byte in piece.encode()] if self.bytes else [self.unknown]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids; none for null and empty texts."""
        if not text:
            return np.zeros(0, "<i4")
        return np.frombuffer(self.memory.join(self.word.findall(self.prefix + text.replace(" ", BLANK))), "<i4")

    def decode(self, ids: np.ndarray | None) -> str:
        """Text of the ids; bytes that form no character become the replacement character."""
        text = b"".join(map(self.output.__getitem__, () if ids is None else ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def _transducer(definition: bytes) -> PieceTransducer:
    return kept_encoder(definition, lambda: PieceTransducer(definition))


def read_definition(path: str | None = None) -> bytes:
    """A model file's bytes, to be sent with the tasks: executors need not have the file."""
    with open(path or tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, definition: bytes) -> DataFrame:
    """Token ids of every whole ``text``: ``row`` (all input columns, whatever their names) and ``ids``."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(definition)
        for texts in batches:
            yield pd.Series([transducer.encode(text) for text in texts], dtype="object")

    return documents.select(F.struct("*").alias("row"), encode("text").alias("ids"))


def decode_ids(encoded: DataFrame, definition: bytes) -> DataFrame:
    """Text of every row's ``ids``: ``row`` (all input columns, whatever their names) and ``decoded``."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(definition)
        for column in batches:
            yield pd.Series([transducer.decode(ids) for ids in column], dtype="object")

    return encoded.select(F.struct("*").alias("row"), decode("ids").alias("decoded"))


def encode_checked(documents: DataFrame, definition: bytes) -> DataFrame:
    """Like ``encode_texts``, with ``round_trip``: whether decoding the ids gives the text back.

    Null counts as the empty text. Both ways go through one process, so a task holds one transducer.
    """

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(definition)
        for texts in batches:
            parts, ends, same = [], [0], []
            for text in (value.as_py() or "" for value in texts):
                parts.append(transducer.encode(text))
                ends.append(ends[-1] + len(parts[-1]))
                same.append(transducer.decode(parts[-1]) == text)
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, "<i4"), *parts])))
            yield pa.StructArray.from_arrays([ids, pa.array(same)], ["ids", "round_trip"])

    return documents.select(F.struct("*").alias("row"), encode("text").alias("found")).select("row", "found.*")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document's token ids, and whether decoding them gives the text back."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_checked(documents, read_definition(model)).select(
        "row.doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), "round_trip"
    )
