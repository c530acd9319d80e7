"""Texts of an Arrow batch as NumPy arrays, for operators that scan every byte.

A block holds whole texts: the UTF-8 bytes of consecutive rows in one array
and the bounds of each row in it. Hashes of any stretch of a block come from
prefix sums: with ``prefix[i] = sum(v[j] * P**j, j < i)`` modulo 2**64, the
stretch ``[s, e)`` has the hash ``(prefix[e] - prefix[s]) * P**-s``, equal for
equal stretches wherever they start.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Scans need up to about 70 times this much memory; larger blocks are no faster.
BLOCK_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def text_blocks(
    column: pa.Array, limit: int = BLOCK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, bounds)`` of blocks of about ``limit``
    bytes; a longer text is a block by itself. NULL counts as empty.
    """
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def code_points(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block's code points and the bounds of its rows in them. Bytes that
    are no UTF-8 become U+FFFD.
    """
    raw = data.tobytes()
    try:
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    except UnicodeDecodeError:
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        return points, np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    if len(points) == len(data):
        return points, bounds
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points, before[bounds]


@cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its kind and its lower-case form (itself where
    that form has several code points).
    """
    kind, lower = np.zeros(0x110000, np.uint8), np.arange(0x110000, dtype=np.uint32)
    for i in range(0x32400):
        first = unicodedata.category(chr(i))[0]
        if first in "LN":
            kind[i] = LETTER if first == "L" else NUMBER
            if len(small := chr(i).lower()) == 1:
                lower[i] = ord(small)
    kind[WHITE_SPACE] = SPACE
    return kind, lower


_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each.
    One table is kept for all lengths; it grows with the longest.
    """
    if not _powers or len(_powers[0]) < n:
        factors = np.empty((2, 1 << max(n, 1 << 16).bit_length()), np.uint64)
        factors.T[:] = _BASE, _INVERSE
        factors[:, 0] = 1
        _powers[:] = np.multiply.accumulate(factors, axis=1)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums for :func:`stretch_hash`; one longer than ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    up, _ = powers(len(values))
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=out[1:])
    return out


def stretch_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every ``values[start:end]``."""
    _, down = powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def words(space: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the stretches without ``space`` inside each row, and
    for each row the index of its first word, with the number of words last.
    """
    n = len(space)
    if not n:
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(bounds), np.int64)
    solid = ~space
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    start = solid.copy()
    start[1:] &= space[:-1] | edge[1:-1]
    end = solid.copy()
    end[:-1] &= space[1:] | edge[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, bounds)
