"""Removal of long passages that repeat across documents.

A passage of ``WINDOW`` words repeats if the same words also stand in a document
with a smaller key. Any such passage contains a whole block of the document's
fixed grid of ``WINDOW // 2`` words, so the search has two steps:

1. Anchors. Every document's grid blocks are indexed and probed with every
   rolling window of all documents. A block that another document holds is an
   anchor.
2. Extension. Around the anchors, every window of ``WINDOW`` words looks for the
   smallest document that holds it; neighbouring hits join into maximal repeats.

Hashes travel packed, a few hundred thousand to a row, and each task first
settles what its own documents share. A passage found in a third of all
documents therefore costs one entry per task, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.text_arrays import ngrams, row_ranges, slices, words

WINDOW = 50
BLOCK = WINDOW // 2
_SETTLE = 2_000_000

_ASK = ("bucket int, probes binary, hashes binary, ids binary, places binary, "
        "known_ids binary, known_starts binary, known_ends binary")
_SPAN = "id bigint, first bigint, last bigint"


def _packed(bits: int, row_bucket: np.ndarray, probes: tuple[np.ndarray, np.ndarray] | None,
            asked: list[np.ndarray], known: list[np.ndarray]) -> pa.RecordBatch:
    """One row per bucket: its probes and questions, and an even share of what is known."""
    count = 1 << bits
    order = np.argsort(row_bucket, kind="stable")
    bounds = row_ranges(row_bucket[order], count)
    cut = {name: [x[order][bounds[b]:bounds[b + 1]].tobytes() for b in range(count)]
           for name, x in zip(("hashes", "ids", "places"), asked)}
    if probes:
        edges = row_ranges(probes[0], count)
        cut["probes"] = [probes[1][edges[b]:edges[b + 1]].tobytes() for b in range(count)]
    else:
        cut["probes"] = [b""] * count
    for name, x in zip(("known_ids", "known_starts", "known_ends"), known):
        cut[name] = [part.tobytes() for part in np.array_split(x, count)]
    names = [c.split()[0] for c in _ASK.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(count, dtype=np.int32)), *[pa.array(cut[n], pa.binary()) for n in names[1:]]], names)


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _answers(table: pa.Table, ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Table:
    columns = [np.concatenate([_column(table, name, np.int64), own]) for name, own in
               (("known_ids", ids), ("known_starts", first), ("known_ends", last))]
    return pa.table(dict(zip(("id", "first", "last"), columns)))


def _groups(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of every run of equal values."""
    head = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))[:len(sorted_keys)]
    return head, np.diff(np.append(head, len(sorted_keys)))


def _settled(batches: Iterator[pa.RecordBatch], read: Callable, settle: Callable) -> Iterator[pa.RecordBatch]:
    """Gather the arrays that ``read`` yields and settle them in portions of bounded size."""
    for batch in batches:
        held: list[tuple[np.ndarray, ...]] = []
        for part in read(batch):
            held.append(part)
            if sum(len(p[0]) for p in held) >= _SETTLE:
                yield settle(*map(np.concatenate, zip(*held)))
                held = []
        if held:
            yield settle(*map(np.concatenate, zip(*held)))


def _anchors(docs: DataFrame, bits: int) -> DataFrame:
    """Grid blocks (by their first word) that also occur in another document."""
    def read(batch: pa.RecordBatch):
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, data, bounds in slices(batch.column(1)):
            row, _, _, hashes = words(data, bounds)
            at, grams = ngrams(row, hashes, BLOCK)
            yield ids[first + row[at]], at - row_ranges(row, len(bounds) - 1)[row[at]], grams

    def settle(ids: np.ndarray, place: np.ndarray, grams: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(grams, kind="stable")
        ids, place, grams = ids[order], place[order], grams[order]
        head, size = _groups(grams)
        differs = ids != np.repeat(ids[head], size)
        shared = np.repeat(np.logical_or.reduceat(differs, head), size) if len(head) else differs
        block = place % BLOCK == 0
        sole, known = block & ~shared, block & shared
        bucket, low = grams >> np.uint64(64 - bits), (grams >> np.uint64(32 - bits)).astype(np.uint32)
        return _packed(bits, bucket[sole], (bucket[head], low[head]),
                       [low[sole], ids[sole], place[sole]], [ids[known], place[known], place[known]])

    def probe(table: pa.Table) -> pa.Table:
        probes = np.sort(_column(table, "probes", np.uint32))
        repeated = np.unique(probes[1:][probes[1:] == probes[:-1]])
        hit = np.isin(_column(table, "hashes", np.uint32), repeated)
        place = _column(table, "places", np.int64)[hit]
        return _answers(table, _column(table, "ids", np.int64)[hit], place, place)

    asked = docs.mapInArrow(lambda batches: _settled(batches, read, settle), _ASK)
    return asked.groupBy("bucket").applyInArrow(probe, _SPAN)


def _maximal(ids: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """Join neighbouring windows of one document into spans of words."""
    order = np.lexsort((place, ids))
    ids, place = ids[order], place[order]
    opens = np.ones(len(ids), bool)
    opens[1:] = (ids[1:] != ids[:-1]) | (place[1:] > place[:-1] + 1)
    start = np.flatnonzero(opens)
    return [ids[start], place[start], place[np.append(start[1:], len(ids)) - 1] + WINDOW if len(ids) else place]


def _repeated(anchored: DataFrame, bits: int) -> DataFrame:
    """Spans of words covered by windows that a smaller document also holds."""
    def read(batch: pa.RecordBatch):
        batch = batch.filter(pc.is_valid(batch.column(2)))
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, data, bounds in slices(batch.column(1)):
            row, _, _, hashes = words(data, bounds)
            begin = row_ranges(row, len(bounds) - 1)
            near = np.zeros(len(hashes) + 1, np.int64)
            for i in range(len(bounds) - 1):
                block = begin[i] + np.array(batch.column(2)[first + i].as_py(), np.int64)
                np.add.at(near, np.maximum(block - (WINDOW - BLOCK), begin[i]), 1)
                np.add.at(near, block + 1, -1)
            at, grams = ngrams(row, hashes, WINDOW)
            _, route = ngrams(np.zeros_like(row), hashes, 5)
            for step in (1, 2, 4, 8, 16, WINDOW - 5 + 1 - 32):
                route = np.minimum(route[:-step], route[step:])
            keep = np.cumsum(near)[at] > 0
            at, grams = at[keep], grams[keep]
            yield ids[first + row[at]], at - begin[row[at]], grams, route[at] if len(at) else grams

    def settle(ids, place, grams, route) -> pa.RecordBatch:
        order = np.lexsort((ids, grams))
        ids, place, grams, route = ids[order], place[order], grams[order], route[order]
        head, size = _groups(grams)
        later = ids != np.repeat(ids[head], size)
        return _packed(bits, route[~later] >> np.uint64(64 - bits), None,
                       [grams[~later], ids[~later], place[~later]], _maximal(ids[later], place[later]))

    def smallest(table: pa.Table) -> pa.Table:
        grams, ids, place = (_column(table, n, k) for n, k in
                             (("hashes", np.uint64), ("ids", np.int64), ("places", np.int64)))
        order = np.lexsort((ids, grams))
        grams, ids, place = grams[order], ids[order], place[order]
        head, size = _groups(grams)
        later = ids != np.repeat(ids[head], size)
        return _answers(table, *_maximal(ids[later], place[later]))

    asked = anchored.mapInArrow(lambda batches: _settled(batches, read, settle), _ASK)
    return asked.groupBy("bucket").applyInArrow(smallest, _SPAN)


def _cut(text: Column, first: Column, last: Column) -> Column:
    def cut(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        for text, starts, ends in zip(texts.cast(pa.binary()), firsts, lasts):
            own = (text.as_py() or b"").split()
            counts.append(len(own))
            if starts.is_valid:
                drop = np.zeros(len(own), bool)
                for a, b in zip(starts.as_py(), ends.as_py()):
                    drop[a:b] = True
                own = [own[i] for i in np.flatnonzero(~drop)]
            removed.append(counts[-1] - len(own))
            kept.append(b" ".join(own))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(removed)],
            ["text", "n_words", "n_removed"])

    return F.arrow_udf(cut, "text string, n_words bigint, n_removed bigint")(text, first, last)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rewrite ``text`` as its kept words joined by one space; add ``n_words`` and ``n_removed``.

    Windows are judged on the input, not on what other removals leave. NULL
    counts as an empty text. Rows without a key keep all their words and are
    not compared; rows repeated under one key aren't repeats of each other.
    """
    bits = max(6, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2).bit_length()
    rows = docs.select(key, text)
    blocks = _anchors(rows.where(F.col(key).isNotNull()), bits).groupBy("id").agg(
        F.collect_list("first").alias("_blocks")).withColumnRenamed("id", "_id")
    # Both joins shuffle the same columns in the same way, so Spark moves the texts once.
    anchored = rows.join(blocks.hint("shuffle_hash"), rows[key] == blocks["_id"], "left").drop("_id")
    spans = _repeated(anchored, bits).groupBy("id").agg(
        F.collect_list("first").alias("_first"), F.collect_list("last").alias("_last")).withColumnRenamed("id", "_id")
    marked = docs.join(spans.hint("shuffle_hash"), docs[key] == spans["_id"], "left")
    cut = marked.withColumn("_cut", _cut(F.col(text), F.col("_first"), F.col("_last")))
    return cut.withColumns({text: F.col("_cut.text"), "n_words": F.col("_cut.n_words"),
                            "n_removed": F.col("_cut.n_removed")}).drop("_id", "_first", "_last", "_cut")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
