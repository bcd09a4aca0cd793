"""Vectorised hashing of the words of whole texts.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. All functions work on an Arrow string array at once:
word hashes are substring hashes taken from one running polynomial sum over
the text bytes, and the hash of any run of words comes from one running sum
over the word hashes, so the cost is linear in the bytes whatever the window.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module with the jobs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE_BYTES = (9, 10, 11, 12, 13, 32)
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95
BLOCK = 1 << 18      # text bytes hashed at once


@dataclass
class Words:
    """Words of a batch of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text i; ``start`` and ``end``
    are byte positions in ``data``; nulls have no words.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def powers(base: int, size: int) -> np.ndarray:
    """base**i modulo 2**64 for i < size."""
    table = np.full(size, base, dtype=np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values; each seed gives another."""
    x = x + np.uint64((seed * BYTE_BASE + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words at these byte positions, taken block by block, so
    that a very long text needs little more memory than its bytes."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(WORD_BASE))
    out = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        upto = max(first + 1, int(np.searchsorted(end, start[first] + BLOCK, side="right")))
        low, high = start[first], end[upto - 1]
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers(BYTE_BASE, high - low), out=total[1:])
        begin = start[first:upto] - low
        out[first:upto] = mix((total[end[first:upto] - low] - total[begin])
                              * powers(inverse(BYTE_BASE), high - low)[begin])
        first = upto
    return out


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words and their hashes; ``lower`` folds A-Z to a-z first."""
    texts = texts.cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = (np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None
            else np.zeros(0, np.uint8))
    offsets = offsets - offsets[0]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(n + 1, np.int64), empty, empty, data)
    is_space = np.zeros(256, bool)
    is_space[list(SPACE_BYTES)] = True
    inside = ~is_space[data]
    head = inside.copy()
    head[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    head[edges] = inside[edges]                    # a text never continues the one before
    tail = np.zeros(len(data), bool)
    tail[:-1] = inside[:-1] & (~inside[1:] | head[1:])
    tail[-1] = inside[-1]
    start, end = np.flatnonzero(head), np.flatnonzero(tail) + 1
    del head, tail, inside
    hashes = hash_words(data, start, end)
    return Words(hashes, np.searchsorted(start, offsets), start, end, data)


def runs(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each position on, and whether all of
    them belong to one text."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(n, np.uint64), np.zeros(n, bool)
    total = np.zeros(n + 1, np.uint64)
    values = words.hashes if not seed else mix(words.hashes, seed)
    np.cumsum(values * powers(WORD_BASE, n), out=total[1:])
    out = np.zeros(n, np.uint64)
    out[:n - size + 1] = mix((total[size:] - total[:n - size + 1]) * powers(inverse(WORD_BASE), n - size + 1))
    last = np.repeat(words.first[1:], words.count())
    return out, np.arange(n) + size <= last


def pieces(batch: pa.RecordBatch, column: str, size: int = 1 << 20):
    """Consecutive slices of a batch with about ``size`` text bytes each (a
    longer text comes alone), so that memory doesn't follow the batch size."""
    texts = batch.column(column).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    at = 0
    while at < len(texts):
        upto = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        upto = min(max(upto, at + 1), len(texts))
        yield batch.slice(at, upto - at)
        at = upto
