"""Words and word windows of many texts at once, as NumPy arrays of 64-bit hashes.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Hashes are Rabin-Karp polynomials modulo 2**64: one running sum over
the bytes gives every word's hash, one over the words gives every window's.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes hashed at a time, so that 8-byte values per byte stay small.
SLICE_BYTES = 1 << 19

BYTE_BASE = 0x9E3779B97F4A7C15
WINDOW_BASE = 0xD6E8FEB86659FD93
CHECK_BASE = 0xA0761D6478BD642F


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    code = np.arange(256, dtype=np.uint64)
    if lower:
        code[65:91] += np.uint64(32)
    return mix(code + np.uint64(1))


BYTE_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


@lru_cache(maxsize=6)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i from 0 to n."""
    size = 1 << max(int(n).bit_length(), 10)
    return _powers(base, size)[: n + 1], _powers(pow(base, -1, 1 << 64), size)[: n + 1]


class Words(NamedTuple):
    """The words of a column of texts, in order."""

    data: np.ndarray  # bytes of all texts, joined
    offsets: np.ndarray  # where each text begins in data, and the end of the last
    start: np.ndarray  # first byte of each word in data
    end: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words
    hash: np.ndarray  # hash of each word


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column, joined, and the offsets of its texts; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = texts.cast(pa.large_string()).fill_null("")
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if where else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find and hash the words of every text; lower: A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    values = BYTE_VALUES[lower]
    starts, ends, hashes = [], [], []
    a = 0
    while a < len(offsets) - 1:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + SLICE_BYTES, side="right")) - 1)
        low, high = int(offsets[a]), int(offsets[b])
        piece = data[low:high]
        edge = np.zeros(high - low + 1, dtype=bool)
        edge[offsets[a : b + 1] - low] = True
        space = SPACE[piece]
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= space[:-1]
        after[:-1] |= space[1:]
        start = np.flatnonzero(~space & before)
        end = np.flatnonzero(~space & after) + 1
        power, inverse = powers(BYTE_BASE, high - low)
        total = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[piece] * power[:-1], out=total[1:])
        hashes.append(mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64)))
        starts.append(start + low)
        ends.append(end + low)
        a = b
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(
        data,
        offsets,
        start,
        np.concatenate(ends) if ends else start,
        np.searchsorted(start, offsets),
        np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
    )


class Windows(NamedTuple):
    """All windows of a fixed number of consecutive words that lie within one text."""

    at: np.ndarray  # index of each window's first word
    hash: np.ndarray  # hash of its word sequence
    check: np.ndarray  # a second hash of the same sequence


def windows(words: Words, width: int) -> Windows:
    """Hash every window of width words by the difference of two running sums."""
    n = len(words.hash)
    last = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.arange(n) + width <= last)
    found = []
    for base in (WINDOW_BASE, CHECK_BASE):
        power, inverse = powers(base, n)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(words.hash * power[:-1], out=total[1:])
        found.append(mix((total[at + width] - total[at]) * inverse[at]))
    return Windows(at, *found)
