"""Exact ranked search for many queries at once, over sketches of the documents.

A document's sketch has ``SLOTS`` slots. Every term is hashed to one, and a slot
keeps the greatest count of its terms, so it can only overstate what a term adds
to a score. Only slots in use are stored, about three bytes for a distinct term.

A search reads the sketches for a batch of queries and gets upper bounds of all
scores. The documents with the highest bounds are scored exactly from their
texts. That sets a threshold for each query, and every further document whose
bound reaches it is scored too. What is left can't be among the best, so the
result equals that of scoring everything.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower
case, and are told apart by 64-bit hashes. A rare term weighs more than a common
one, and a term's count adds less the more there are and the longer the text is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.text_arrays import slices, words
from lakeshore.llm.totals import corpus_counts
from lakeshore.sources.tables import stage

SLOTS = 1 << 16
MANY = 255  # stands for this count and any greater one
QUERIES, DOCUMENTS = 256, 512  # scored against each other at once
_BYTES = np.array([b if chr(b).isalnum() or b > 127 else 32 for b in range(256)], np.uint8)
_BYTES[ord("A"):ord("Z") + 1] += 32


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every row's distinct terms, by row and hash."""
    parts = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for first, data, bounds in slices(texts):
        row, _, _, hashes = words(_BYTES[data], bounds)
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        at = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (hashes[1:] != hashes[:-1])][:len(row)])
        parts.append((row[at] + first, hashes[at], np.diff(np.r_[at, len(row)])))
    return tuple(map(np.concatenate, zip(*parts)))


def sketch(text: Column) -> Column:
    """A text's number of terms, its slots in use and the greatest count in each."""
    def run(texts: pa.Array) -> pa.Array:
        row, hashes, count = _terms(texts)
        slot = (hashes >> np.uint64(48)).astype(np.uint16)
        at = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (slot[1:] != slot[:-1])][:len(row)])
        most = np.minimum(np.maximum.reduceat(count, at), MANY).astype(np.uint8) if len(at) else np.empty(0, np.uint8)
        slot, cut = slot[at], np.searchsorted(row[at], np.arange(len(texts) + 1))
        total = np.bincount(row, count, len(texts)).astype(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(total), *(pa.array([part[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())
                                for part in (slot, most))], ["terms", "slots", "counts"])

    return F.arrow_udf(run, "terms bigint, slots binary, counts binary")(text)


@dataclass
class Corpus:
    """What scores need to know of all documents: how many have terms, and their terms with repeats."""

    documents: int
    terms: int

    def impact(self, count: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """What ``count`` occurrences add to the score of a text of so many ``terms``, before weighing."""
        length = 50 + 50 * terms * self.documents // self.terms
        return 1_000_000_000 * count // (1000 * count + 20 * length)

    def weight(self, documents: int) -> int:
        """The weight of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * documents + 1)))


class Batch:
    """Some queries' terms and weights, as a matrix with a row per term or slot."""

    def __init__(self, query: np.ndarray, keys: np.ndarray, weight: np.ndarray, queries: int):
        self.keys, row = np.unique(keys, return_inverse=True)
        self.weights = np.zeros((len(self.keys), queries))
        np.add.at(self.weights, (row, query), weight)

    def scores(self, rows: int, row: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Every row's score for every query. Sums stay far below 2**53, so they are exact."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        impacts = np.zeros((rows, len(self.keys)))
        impacts[row[known], at[known]] = impact[known]
        return impacts @ self.weights


def _bounds(batches: Iterator[pa.RecordBatch], corpus: Corpus, queries: Batch
            ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of documents and upper bounds of their scores."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS):
            keys, terms, slots, counts = batch.slice(start, DOCUMENTS).columns
            used = [np.frombuffer(b"".join(c.to_pylist()), kind) for c, kind in ((slots, np.uint16), (counts, np.uint8))]
            row = np.repeat(np.arange(len(keys)), [len(c) for c in counts.to_pylist()])
            count = used[1].astype(np.int64)
            impact = corpus.impact(count, terms.to_numpy()[row])
            yield keys, queries.scores(len(keys), row, used[0], np.where(count == MANY, 1_000_000, impact))


def rank(docs: DataFrame, queries: DataFrame, k: int, key: str = "doc_id", text: str = "text",
         query_key: str = "item_id", query: str = "text") -> DataFrame:
    """Each query's ``k`` best documents with a score above 0: ``query_key, rank, key, score``.

    Equal scores are ranked by ``key``. Queries pass through the driver, ``QUERIES`` in a batch,
    and each batch reads the sketches twice; repeated rows of ``queries`` count once. Texts
    without terms match nothing.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).alias("id"), F.col(query).alias("text")).distinct().toArrow()
    query_kind = queries.schema[query_key].dataType.simpleString()
    nothing = spark.createDataFrame([], f"{query_key} {query_kind}, rank int, {key} {kind}, score bigint")
    of, hashes, _ = _terms(asked["text"].combine_chunks())
    known = np.unique(hashes)
    if not len(known):
        return nothing

    def count(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        row, found, times = _terms(batch.column(0))
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        totals[:-2] += np.bincount(at[known[at] == found], minlength=len(known))
        totals[-2:] += len(np.unique(row)), times.sum()

    totals = corpus_counts(docs.select("text"), count, (len(known) + 2,))
    corpus = Corpus(*map(int, totals[-2:]))
    if not corpus.documents:
        return nothing
    weight = np.array([corpus.weight(int(n)) for n in totals[:-2]])[np.searchsorted(known, hashes)]
    index = stage(spark, docs.select("key", sketch(F.col("text")).alias("s")).select("key", "s.*").where("terms > 0"),
                  "sketches")
    result = None
    for start in range(0, asked.num_rows, QUERIES):
        own = (of >= start) & (of < start + QUERIES)
        if own.any():
            part = _rank_batch(docs, index, corpus, of[own] - start, hashes[own], weight[own],
                               asked["id"].slice(start, QUERIES).combine_chunks(), k, kind, query_kind)
            result = part if result is None else result.union(part)
    return result.toDF(query_key, "rank", key, "score")


def _rank_batch(docs: DataFrame, index: DataFrame, corpus: Corpus, of: np.ndarray, hashes: np.ndarray,
                weight: np.ndarray, ids: pa.Array, k: int, kind: str, query_kind: str) -> DataFrame:
    spark = docs.sparkSession
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "key")

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's ``k`` highest bounds among a task's documents."""
        slots, best = Batch(of, (hashes >> np.uint64(48)).astype(np.uint16), weight, len(ids)), None
        for keys, bounds in _bounds(batches, corpus, slots):
            table = pa.table({"key": keys})
            if best is not None:
                table, bounds = pa.concat_tables([best[0], table]), np.vstack([best[1], bounds])
            top = np.argpartition(-bounds, min(k, len(bounds)) - 1, 0)[:k]
            kept = np.unique(top)
            chosen = np.full_like(bounds, -1)
            np.put_along_axis(chosen, top, np.take_along_axis(bounds, top, 0), 0)
            best = table.take(pa.array(kept)), chosen[kept]
        if best is not None:
            row, query = np.nonzero(best[1] > 0)
            yield _rows(query, best[0]["key"].combine_chunks().take(pa.array(row)), best[1][row, query])

    def reaching(thresholds: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slots = Batch(of, (hashes >> np.uint64(48)).astype(np.uint16), weight, len(ids))
            for keys, bounds in _bounds(batches, corpus, slots):
                row, query = np.nonzero(bounds >= thresholds)
                yield _rows(query, keys.take(pa.array(row)), bounds[row, query])
        return run

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Batch(of, hashes, weight, len(ids))
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS):
                keys, texts, wanted = batch.slice(start, DOCUMENTS).columns
                row, found, count = _terms(texts)
                total = np.bincount(row, count, len(keys)).astype(np.int64)
                scores = terms.scores(len(keys), row, found, corpus.impact(count, total[row]))
                query = wanted.flatten().to_numpy()
                row = np.repeat(np.arange(len(keys)), wanted.value_lengths().to_numpy())
                yield _rows(query, keys.take(pa.array(row)), scores[row, query])

    def scored(candidates: DataFrame) -> DataFrame:
        """Exact scores of the candidates; every text is read once for all of its queries."""
        wanted = stage(spark, candidates.groupBy("key").agg(F.collect_list("query").alias("wanted")), "candidates")
        return docs.join(wanted, "key").select("key", "text", "wanted").mapInArrow(exact, schema).where("score > 0")

    schema = f"query int, key {kind}, score bigint"
    place = F.row_number().over(by_score)
    first = index.mapInArrow(highest, schema).withColumn("rank", place).where(F.col("rank") <= k)
    thresholds = np.ones(len(ids))
    for row in scored(first).withColumn("rank", place).where(F.col("rank") == k).select("query", "score").collect():
        thresholds[row["query"]] = row["score"]
    best = scored(index.mapInArrow(reaching(thresholds), schema)).withColumn("rank", place).where(F.col("rank") <= k)
    names = F.arrow_udf(lambda query: ids.take(query), query_kind)
    return best.select(names("query"), "rank", "key", "score")


def _rows(query: np.ndarray, keys: pa.Array, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), keys, pa.array(score.astype(np.int64))],
                                      ["query", "key", "score"])


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return rank(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), 50)
