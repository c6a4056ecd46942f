"""Vectorised hashing of the words and byte windows of Arrow text columns.

The operators that compare text run inside Arrow batches. This module turns a batch
into flat numpy arrays without a Python loop over words or characters: a batch's UTF-8
buffer is hashed once by a polynomial over its bytes, whose prefix sums give the hash of
any word or window in constant time. Hashes are 64-bit; two different strings share one
with a probability of about 2**-64.

A null text has no bytes. Words are runs of bytes other than ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes that part words when punctuation does too: all of ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes hashed at once: bounds the scratch arrays whatever the length of a text.
BLOCK = 1 << 16

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A text column as one byte array and the ``n + 1`` offsets of its rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the polynomial hash: ``n + 1`` values."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``, the same wherever the bytes stand."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def _cuts(data: np.ndarray, offsets: np.ndarray, space: np.ndarray) -> list[int]:
    """Positions that split the bytes into blocks without splitting a word."""
    cuts = [0]
    while cuts[-1] < len(data):
        at = cuts[-1] + BLOCK
        if at >= len(data):
            cuts.append(len(data))
            break
        row_end = int(offsets[np.searchsorted(offsets, at)])
        while at < row_end and not (near := space[data[at : min(at + 4096, row_end)]]).any():
            at += 4096
        cuts.append(min(row_end, at + int(near.argmax())) if at < row_end else row_end)
    return cuts


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False,
          space: np.ndarray = _SPACE) -> tuple[np.ndarray, ...]:
    """The words of all rows: their hashes, starts and ends, and each row's first word.

    ``first`` has one value more than there are rows, so that row ``i`` has the words
    ``first[i]:first[i + 1]``. With ``fold_case`` A-Z hash like a-z.
    ``space`` says for each byte value whether it parts words.
    """
    hashes, starts, ends = [], [], []
    cuts = _cuts(data, offsets, space)
    for low, high in zip(cuts, cuts[1:]):
        block = data[low:high]
        inside = np.zeros(len(block) + 2, bool)
        inside[1:-1] = ~space[block]
        edges = np.zeros(len(block) + 1, bool)
        rows = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high, "right")] - low
        edges[rows] = True
        start = np.flatnonzero(inside[1:] & (edges | ~inside[:-1]))
        end = np.flatnonzero(inside[:-1] & (edges | ~inside[1:]))
        sums = prefix_hash(_LOWER[block] if fold_case else block)
        hashes.append(span_hash(sums, start, end))
        starts.append(start + low)
        ends.append(end + low)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    start = np.concatenate(starts)
    return np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, offsets)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive values; the caller skips those over a row's end."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total *= np.uint64(_BASE)
        total += hashes[i : i + n]
    return mix(total)
