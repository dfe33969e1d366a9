"""Words and word n-grams of Arrow text columns as NumPy arrays.

Tasks that hash every word of a corpus work on whole column slices instead of
on Python strings. A word is a run of bytes without ASCII white space, so it is
the same for any language and needs no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=16)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(base, -1, 1 << 64)
    up, down = (np.full(size, b, np.uint64) for b in (base, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _spans(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash (modulo 2**64) of ``values[start:end]`` for many spans at once."""
    up, down = _powers(base, 1 << max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES
           ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes``.

    Yields the first row, the UTF-8 bytes and the row bounds within them.
    NULL counts as an empty text; a longer text forms a slice of its own.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte, end byte and hash of every word of a slice."""
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edge], closes[edge - 1] = inside[edge], inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(bounds, start, "right") - 1
    return row, start, end, _spans(data.astype(np.uint64) + np.uint64(1), start, end, _BYTE_BASE)


def ngrams(row: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every run of ``n`` words that lies within one row."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(row[n - 1:] == row[:count])
    return at, _spans(hashes, at, at + n, _WORD_BASE)


def row_ranges(row: np.ndarray, rows: int) -> np.ndarray:
    """Bounds of each row's run in an ascending ``row`` column."""
    return np.searchsorted(row, np.arange(rows + 1))
