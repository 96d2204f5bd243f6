"""Word hashes of whole Arrow batches of text, computed on their byte buffers.

Words are cut and hashed with a few numpy passes over the batch's bytes instead
of one Python string per word.  A :class:`Words` block holds the words of
several texts one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BITS = (1 << 64) - 1

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes = SPACES, fold_case: bool = False) -> np.ndarray:
    """A 64-bit code for every byte value; 0 marks the bytes between words."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and of its inverse."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(max(BLOCK_BYTES, 1 << (size - 1).bit_length()) if size else 1)
    return up[:size], down[:size]


@dataclass
class Words:
    """Words of ``texts`` consecutive texts: hash, text number and byte range of each."""

    texts: int
    data: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each position on, and whether they lie in one text."""
        size = len(self.hashes) - n + 1
        if size <= 0:
            return np.empty(0, np.uint64), np.empty(0, bool)
        return self.spans(np.arange(size), np.arange(n, n + size)), self.text[:size] == self.text[n - 1 :]

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words from ``first`` up to, not including, ``last``."""
        up, down = powers(len(self.hashes) + 1)
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * up[1:], out=sums[1:])
        return mix((sums[last] - sums[first]) * down[first])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string array; nulls are empty texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def blocks(texts: pa.Array, codes: np.ndarray) -> Iterator[Words]:
    """Cut an array of texts into words, about ``BLOCK_BYTES`` of whole texts at a time."""
    data, offsets = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _cut(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], codes)
        first = last


def _cut(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> Words:
    values = codes[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # a text's first word may touch the text before
    start = np.flatnonzero(begins)
    if not len(start):
        none = np.empty(0, np.int64)
        return Words(len(offsets) - 1, data, np.empty(0, np.uint64), none, none, none)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    up, down = powers(len(data))
    hashes = mix(np.add.reduceat(values * up, start) * down[start])
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(len(offsets) - 1, data, hashes, text, start, np.flatnonzero(ends) + 1)


def lists(values: pa.Array, text: np.ndarray, texts: int) -> pa.Array:
    """Values ordered by text number as one list per text."""
    offsets = np.zeros(texts + 1, np.int32)
    np.cumsum(np.bincount(text, minlength=texts), out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)
