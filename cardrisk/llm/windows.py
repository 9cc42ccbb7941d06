"""Content-defined grouping of all fixed-length windows of a text.

Two equal windows choose the same anchor: the ``GRAM``-byte string with the smallest hash
inside them. Neighbouring windows mostly share an anchor, so a text falls into a few runs of
windows per anchor, and equal windows anywhere meet under the same anchor.
"""

from __future__ import annotations

import numpy as np

#: Bytes of an anchor; a power of two.
GRAM = 32
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], "u8")


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size``-byte string (a power of two), doubling the length each step."""
    value = (data.astype("u8") + np.uint64(1)) * _MIX[0]
    step = 1
    while step < size:
        value = (value[:-step] * _MIX[1] + value[step:]) * _MIX[0]
        value ^= value >> np.uint64(32)
        step *= 2
    return value


def _sliding_least(value: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        value = np.minimum(value[:-step], value[step:])
        step *= 2
    return np.minimum(value[: len(value) - (width - step)], value[width - step :]) if width > step else value


def window_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: first and last start, anchor, content.

    ``content`` is a hash of all bytes from the run's first window to the end of its last.
    ``length`` must be at least four anchors and at most six.
    """
    if len(data) < length:
        empty = np.zeros(0, "i8")
        return empty, empty, empty, empty
    anchors = gram_hashes(data, GRAM)
    places = np.arange(len(anchors), dtype="u8")
    # The order is by hash, and among equal hashes by place.
    keyed = (anchors & np.uint64(0xFFFFFFFF00000000)) | places
    anchor = (_sliding_least(keyed, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype("i8")
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    long = gram_hashes(data, 4 * GRAM)
    end = last + length - 4 * GRAM
    content = (long[first] * _MIX[0] ^ long[(first + end) // 2]) * _MIX[1] ^ long[end]
    content += (last - first).astype("u8") * _MIX[0]
    return first, last, anchors[anchor[first]].view("i8"), content.view("i8")
