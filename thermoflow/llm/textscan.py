"""Vectorised word scanning of Arrow text columns inside Python tasks.

A record batch is walked in slices of bounded size.  Each slice is one byte
buffer plus document offsets; words are found and hashed with array
operations, so no Python object is made per word.  Longer texts than a slice
are never cut: they form a slice of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Odd multiplier of the polynomial word hash, with its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 & ~7 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def blank_separated() -> np.ndarray:
    """Bytes of words split at space and the controls tab to carriage return."""
    table = np.ones(256, bool)
    table[[0x20, 9, 10, 11, 12, 13]] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Bytes of words made of ASCII letters, digits and any non-ASCII character."""
    table = np.zeros(256, bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = True
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about ``size``
    bytes.  Null texts are empty; offsets count from the run's first byte."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, whole[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z lower-cased and every other byte as it is."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, words before each document) of maximal runs of word
    bytes.  Words never reach across documents."""
    inside = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class WordHasher:
    """64-bit hashes of byte spans, equal for equal bytes."""

    def __init__(self, piece: int = SLICE_BYTES):
        self.piece = piece
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, length: int) -> None:
        if len(self.powers) < length:
            steps = np.full(length, _BASE, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps)
            steps[1:] = _INVERSE
            self.inverses = np.cumprod(steps)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):  # pieces bound the memory that one long text takes
            low = int(starts[first])
            last = max(first + 1, int(np.searchsorted(ends, low + self.piece, "right")))
            high = int(ends[last - 1])
            self._reach(high - low + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self.codes[data[low:high]] * self.powers[:high - low], out=sums[1:])
            a, b = starts[first:last] - low, ends[first:last] - low
            found[first:last] = (sums[b] - sums[a]) * self.inverses[a]
            first = last
        return mix(found)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words; empty when there are fewer."""
    count = max(0, len(words) - n + 1)
    joined = np.full(count, n, np.uint64)
    for i in range(n):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count])
    return joined


def owners(bounds: np.ndarray, count: int) -> np.ndarray:
    """The document of each of ``count`` words, from words before each document."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]


def no_overflow(function):
    """Run a generator of array work with wrap-around integer arithmetic quiet."""
    from functools import wraps

    @wraps(function)
    def quiet(*args, **kwargs):
        with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
            yield from function(*args, **kwargs)

    return quiet
