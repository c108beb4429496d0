"""Hashes of the words and word shingles of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240501)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Texts are hashed in slices of about so many bytes, to bound memory.
SLICE_BYTES = 2_000_000

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i up to ``length``."""
    global _powers
    if len(_powers[0]) <= length:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(length + 1, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text starts (and the last ends)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` that hold about SLICE_BYTES each, or one longer text."""
    _, starts = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES, "right")) - 1)
        yield first, min(last, len(column))
        first = last


def word_hashes(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word (and the end)."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    word = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[starts] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | fresh[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | fresh[1:-1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _power_tables(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * power[: len(raw)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[last] - sums[first]) * inverse[first]), np.searchsorted(first, starts)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, all of it; a text without words has none.
    """
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for first, last in slices(column):
        words, bounds = word_hashes(*text_bytes(column.slice(first, last - first)))
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            runs += words[i : i + len(runs)] * weights[i]
        runs = mixed(runs)
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - begin >= size:
                yield np.unique(runs[begin : end - size + 1])
            elif end > begin:
                short = words[begin:end] * weights[: end - begin]
                yield mixed(np.array([short.sum(dtype=np.uint64) + np.uint64(end - begin)]))
            else:
                yield np.zeros(0, np.uint64)
