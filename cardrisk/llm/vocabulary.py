"""Word-by-word encoding with a bounded memory of words seen before."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import islice


#: Bytes that a memory of words may take, and what an entry takes besides its word and value.
MEMORY_BYTES, ENTRY_BYTES = 64 << 20, 200

_last: list = [None, None]


def kept_encoder(key: object, make: Callable[[], object]) -> object:
    """The encoder this process used last, if it was made for ``key``; else a new one takes its place.

    Spark gives one Python process many tasks, also of different jobs. Later tasks of one job
    go on with what its encoder remembers, and the next job's encoder frees that memory.
    """
    if _last[0] != key:
        _last[:] = None, None
        _last[:] = key, make()
    return _last[1]


class WordMemory(dict):
    """Maps words to their encoded bytes, computing each missing word once.

    Tokenizers that never join text across a blank give the same ids word by word as
    for the whole text, and most words of a corpus repeat. ``limit`` bounds the memory in
    bytes: when it is reached, the later half of the words is forgotten. The frequent ones were
    met first and stay.
    """

    def __init__(self, encode: Callable[[list], Iterable[bytes]], limit: int = MEMORY_BYTES):
        super().__init__()
        self.encode, self.limit, self.taken = encode, limit, 0

    def join(self, words: list) -> bytes:
        try:
            return b"".join(map(self.__getitem__, words))
        except KeyError:
            if self.taken > self.limit:
                frequent = list(islice(self.items(), len(self) // 2))
                self.clear()
                self.taken = 0
                self._keep(frequent)
            missing = [word for word in set(words) if word not in self]
            self._keep(list(zip(missing, self.encode(missing), strict=True)))
            return b"".join(map(self.__getitem__, words))

    def _keep(self, entries: list[tuple]) -> None:
        self.update(entries)
        self.taken += sum(len(word) + len(value) + ENTRY_BYTES for word, value in entries)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
