"""Words, word hashes and n-gram hashes of whole Arrow string columns with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

PIECE = 1 << 18
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 5
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


@functools.cache
def _codes(lower: bool) -> np.ndarray:
    """A random 64-bit code for each byte value; capitals share those of small letters."""
    byte = np.arange(256, dtype=np.uint64)
    if lower:
        byte[65:91] += _U(32)
    return mix(byte + _U(0x51ED27))


@functools.lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def words(raw: np.ndarray, offsets: np.ndarray, apart: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each row's first word.

    ``apart`` says of each byte value whether it separates words."""
    inner = ~apart[raw]
    change = np.diff(inner, prepend=False, append=False).astype(bool) if len(raw) else np.zeros(1, bool)
    first, last = change[:-1] & inner, change[1:] & inner
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    first[cuts] |= inner[cuts]
    last[cuts - 1] |= inner[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are sorted and don't overlap.

    Works through the bytes in pieces that end between spans, so memory doesn't grow
    with the column.
    """
    out = np.zeros(len(starts), np.uint64)
    i, codes = 0, _codes(lower)
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + PIECE, "right")))
        part = codes[raw[low : ends[j - 1]]]
        power, inverse = _powers(PIECE if len(part) <= PIECE else len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[: len(part)], out=total[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        s0 = np.minimum(s, len(part) - 1) if len(part) else s
        out[i:j] = (total[e] - total[s]) * (inverse[s0] if len(part) else _U(1)) + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def marked(size: int, *positions: np.ndarray) -> np.ndarray:
    """The distinct positions from 0 to ``size``, in order."""
    mark = np.zeros(size + 1, bool)
    for p in positions:
        mark[p] = True
    return np.flatnonzero(mark)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def row_of(firsts: np.ndarray) -> np.ndarray:
    """The row of each element, given the index of each row's first element."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def ngrams(hashes: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``n`` words inside a row, and the index of its first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(hashes) - n + 1
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out = (out + hashes[k : k + size]) * _U(_BASE)
        out ^= out >> _U(31)
    room = np.repeat(firsts[1:], np.diff(firsts))[:size] - np.arange(size)
    at = np.flatnonzero(room >= n)
    return mix(out[at]), at
