"""Words of many texts as hashed terms, by array operations on their bytes."""

from __future__ import annotations

from functools import cache

import numpy as np

TERM_BITS = 16
#: Letters, digits and all bytes of non-ASCII characters make words; texts are in lower case before.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
FACTOR = 0x100000001B3
MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _powers(factor: int, size: int) -> np.ndarray:
    """``factor ** 0, 1, ... size - 1`` modulo 2 ** 64."""
    values = np.full(size, factor, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def word_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all words in order, and where each text's begin (with the end appended).

    A word's hash is a polynomial in its bytes, taken from the difference of running
    sums, so that no word is handled on its own.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    inside = WORD_BYTES[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, end = edges[::2], edges[1::2]
    room = 1 << int(len(data)).bit_length()
    sums = np.r_[np.uint64(0), np.add.accumulate((data.astype(np.uint64) + np.uint64(1)) * _powers(FACTOR, room)[:len(data)])]
    value = (sums[end] - sums[first]) * _powers(pow(FACTOR, -1, 1 << 64), room)[first]
    value ^= value >> np.uint64(32)
    terms = (value * MIX >> np.uint64(64 - TERM_BITS)).astype(np.int32)
    starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return terms, np.searchsorted(first, starts)
