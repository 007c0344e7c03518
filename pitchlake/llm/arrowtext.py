"""Vectorised work on Arrow text columns: slices, words, n-gram hashes.

Text is handled as the UTF-8 bytes of a whole slice of rows at once, so no
Python code runs per word. Slices are bounded in bytes, which bounds memory
whatever the length of single texts (one text is never split).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

# Digits, letters, and every byte of a non-ASCII character.
WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[48:58] = WORD_BYTE[65:91] = WORD_BYTE[97:123] = WORD_BYTE[128:] = True


@dataclass
class TextSlice:
    """Rows ``first`` to ``last`` (exclusive) of a column: bytes and row offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Consecutive slices of a string column; nulls are empty texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        lo, hi = offsets[first], offsets[last]
        yield TextSlice(first, last, data[lo:hi], offsets[first:last + 1] - lo)
        first = last


@dataclass
class Words:
    """Start and end byte of every word; ``bounds[r]:bounds[r+1]`` are row r's words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(piece: TextSlice, in_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which the table ``in_word`` holds, within rows."""
    inside = in_word[piece.data]
    n = len(inside)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(piece.offsets), np.int64))
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = piece.offsets[(piece.offsets > 0) & (piece.offsets < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, piece.offsets))


# The constants of the published XXH64 algorithm.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
))


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _lane(x: np.ndarray) -> np.ndarray:
    return _rotate(x * _P2, 31) * _P1


def _xxh64_equal_length(at8, at4, data, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
    pos = starts
    with np.errstate(over="ignore"):
        seed = np.uint64(seed)
        if length >= 32:
            acc = [np.full(len(starts), s, np.uint64) for s in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
            for _ in range(length // 32):
                for k in range(4):
                    acc[k] = _rotate(acc[k] + at8[pos + 8 * k] * _P2, 31) * _P1
                pos = pos + 32
            h = _rotate(acc[0], 1) + _rotate(acc[1], 7) + _rotate(acc[2], 12) + _rotate(acc[3], 18)
            for k in range(4):
                h = (h ^ _lane(acc[k])) * _P1 + _P4
        else:
            h = np.full(len(starts), seed + _P5, np.uint64)
        h = h + np.uint64(length)
        left = length % 32
        while left >= 8:
            h = _rotate(h ^ _lane(at8[pos]), 27) * _P1 + _P4
            pos, left = pos + 8, left - 8
        if left >= 4:
            h = _rotate(h ^ (at4[pos].astype(np.uint64) * _P1), 23) * _P2 + _P3
            pos, left = pos + 4, left - 4
        for _ in range(left):
            h = _rotate(h ^ (data[pos].astype(np.uint64) * _P5), 11) * _P1
            pos = pos + 1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        return h ^ (h >> np.uint64(32))


def xxh64_of_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of ``data[start:end]`` for every range, computed by groups of equal length."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    at8 = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    at4 = np.ndarray((len(data) + 1,), "<u4", padded, strides=(1,))
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    sizes, begins = np.unique(lengths[order], return_index=True)
    out = np.empty(len(starts), np.uint64)
    for size, lo, hi in zip(sizes.tolist(), begins, np.append(begins[1:], len(order))):
        rows = order[lo:hi]
        out[rows] = _xxh64_equal_length(at8, at4, padded, starts[rows], size, seed)
    return out
