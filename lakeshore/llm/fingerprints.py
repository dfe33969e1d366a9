"""Document fingerprints that add up over paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors. So paragraphs may come in any order, and text
can be added or taken out without reading the rest of the document again.

A vector has two parts. ``EXACT`` lanes modulo 2**64 tell different sets of
paragraphs apart. ``ALIKE`` lanes modulo 2**16 count the paragraph's runs of
``RUN`` bytes with random signs; the distance of two such sums estimates how many
runs two documents don't share.

A paragraph ends at a line feed, and a NULL text counts as an empty one.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.llm.text_arrays import mix, slices

EXACT, ALIKE, RUN = 8, 256, 8
WIDTH = EXACT * 8 + ALIKE * 2


def _sums(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of every text's sum over its paragraphs."""
    exact, alike = np.zeros((len(texts), EXACT), np.uint64), np.zeros((len(texts), ALIKE), np.uint16)
    if not len(texts):
        return exact, alike
    split = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    paragraphs, text_of = split.flatten(), pc.list_parent_indices(split).to_numpy()
    hashed = b"".join(blake2b(p).digest() for p in paragraphs.cast(pa.large_binary()).to_pylist())
    first = np.searchsorted(text_of, np.arange(len(texts)))
    exact[:] = np.add.reduceat(np.frombuffer(hashed, np.uint64).reshape(-1, EXACT), first)
    for start, data, bounds in slices(paragraphs):
        runs = len(data) - RUN + 1
        if runs <= 0:
            continue
        row = np.repeat(text_of[start:start + len(bounds) - 1], np.diff(bounds))
        whole = np.ones(runs, bool)
        for edge in range(1, RUN):  # a run must not reach into the next paragraph
            cut = bounds[1:-1] - edge
            whole[cut[(cut >= 0) & (cut < runs)]] = False
        at = np.flatnonzero(whole)
        hashes = mix(np.ndarray(runs, np.uint64, np.ascontiguousarray(data), strides=(1,))[at])
        low, high = int(row[0]), int(row[-1]) + 1
        lane = (row[at] - low) * ALIKE + (hashes % np.uint64(ALIKE)).astype(np.int64)
        sign = 1.0 - 2.0 * (hashes >> np.uint64(63)).astype(np.float64)
        counts = np.bincount(lane, sign, (high - low) * ALIKE).astype(np.int64)
        alike[low:high] += counts.astype(np.uint16).reshape(-1, ALIKE)
    return exact, alike


def _packed(exact: np.ndarray, alike: np.ndarray) -> pa.Array:
    rows = np.hstack([exact.view(np.uint8), alike.view(np.uint8)]) if len(exact) else np.empty((0, WIDTH), np.uint8)
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _unpacked(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(pc.fill_null(prints, b"\0" * WIDTH).to_pylist()), np.uint8).reshape(-1, WIDTH)
    cut = EXACT * 8
    return (np.ascontiguousarray(rows[:, :cut]).view(np.uint64), np.ascontiguousarray(rows[:, cut:]).view(np.uint16))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, ``WIDTH`` bytes."""
    def run(texts: pa.Array) -> pa.Array:
        return _packed(*_sums(texts))

    return F.arrow_udf(run, "binary")(text)


def replaced(fingerprint: Column, removed: Column, added: Column) -> Column:
    """The fingerprint after the whole paragraphs of one text gave way to those of another."""
    def run(prints: pa.Array, old: pa.Array, new: pa.Array) -> pa.Array:
        return _packed(*(p - o + n for p, o, n in zip(_unpacked(prints), _sums(old), _sums(new))))

    return F.arrow_udf(run, "binary")(fingerprint, removed, added)


def likeness(one: Column, other: Column) -> Column:
    """How much of their text two documents share, from 0 to 1, told by their fingerprints.

    Documents with the same paragraphs have 1. Other documents whose paragraphs
    are all shorter than ``RUN`` bytes have 0.
    """
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        (exact_a, alike_a), (exact_b, alike_b) = _unpacked(a), _unpacked(b)

        def length2(lanes: np.ndarray) -> np.ndarray:
            return (lanes.view(np.int16).astype(np.float64) ** 2).sum(1)

        both = length2(alike_a) + length2(alike_b)
        shared = 1 - length2(alike_a - alike_b) / np.maximum(both, 1)
        return pa.array(np.where((exact_a == exact_b).all(1), 1.0, np.where(both > 0, shared.clip(0, 1), 0.0)))

    return F.arrow_udf(run, "double")(one, other)
