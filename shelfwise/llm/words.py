"""Vectorised word splitting: 64-bit word hashes straight from Arrow's UTF-8 buffers.

A word's hash depends on nothing but its bytes, so it is the same on every
executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RADIX = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 512


def byte_table(separators: bytes) -> np.ndarray:
    """Byte to code: 0 for a separator, else the byte with A-Z lower-cased, plus one."""
    table = np.arange(1, 257, dtype=np.uint64)
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


# Words between blanks, and words of letters and digits (every non-ASCII character counts as a letter).
BLANK_SEPARATED = byte_table(b" \t\n\v\f\r")
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not (chr(b).isalnum())))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes and the offset at which each begins (and the last ends). Null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each, and not too many; a longer text gets a range of its own."""
    offsets, low = utf8(texts)[1], 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        high = min(high, low + SLICE_TEXTS)
        yield low, high
        low = high


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Splitter:
    """Splits texts into hashed words. It keeps tables of powers that grow to the longest slice."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text number, first byte and end byte of every word, in order."""
        n = len(data)
        if n >= len(self.up):
            size = max(n + 1, SLICE_BYTES + 1)
            self.up = np.cumprod(np.r_[1, np.full(size - 1, RADIX, np.uint64)].astype(np.uint64), dtype=np.uint64)
            inverse = np.full(size - 1, pow(RADIX, -1, 1 << 64), np.uint64)
            self.down = np.cumprod(np.r_[np.ones(1, np.uint64), inverse], dtype=np.uint64)
        codes = self.table[data]
        inside = codes > 0
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | cut[1:-1]
        last[:-1] &= ~inside[1:] | cut[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * self.up[:n], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self.down[starts])
        return hashes, np.searchsorted(offsets, starts, "right") - 1, starts, ends
