"""Exact top-k search by inner product with a pivot-distance index.

Vectors are lifted onto a sphere, where the largest inner product is the
smallest distance. Each vector is keyed by its nearest pivot and its distance to
it, and the table is sorted by that key. A query visits each pivot's annuli from
its own distance outwards and stops where the triangle inequality proves that no
vector farther out can enter its k best.

The pivots, and the first bound of every query, come from ``SAMPLE`` vectors
chosen by a hash. Neither affects the result, only how much is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 2048
PIVOTS = 32
ANNULUS = 256
#: Queries that are searched in one pass over the index.
QUERIES = 8192


def integer_vector(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL if a component is missing or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    size = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _lift(x: np.ndarray, radius2: float) -> np.ndarray:
    return np.sqrt(np.maximum(radius2 - (x * x).sum(1), 0))


def _spread_pivots(x: np.ndarray) -> np.ndarray:
    """Pivots far from each other: each is the sample's farthest vector from those before."""
    chosen, nearest = [0], np.full(len(x), np.inf)
    while len(chosen) < min(PIVOTS, len(x)):
        nearest = np.minimum(nearest, ((x - x[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(nearest.argmax()))
    return x[chosen]


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k best, ties to smaller ids."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], score[rank < k]


class _Search:
    """One block of queries: their vectors, distances to all pivots and bounds so far."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, pivots: np.ndarray, radius2: float, k: int,
                 sample_ids: np.ndarray, sample: np.ndarray):
        self.ids, self.x, self.k = ids, x, k
        self.reach2 = (x * x).sum(1) + radius2
        self.to_pivot = np.sqrt(np.maximum(self.reach2[:, None] - 2 * (x @ pivots.T), 0))
        self.bound = np.full(len(ids), -np.inf)
        for at in range(0, len(ids), 1024):
            part = slice(at, at + 1024)
            score = np.where(ids[part, None] == sample_ids, -np.inf, x[part] @ sample.T)
            if score.shape[1] >= k:
                self.bound[part] = np.partition(score, -k, 1)[:, -k]

    def visit(self, pivot: np.ndarray, distance: np.ndarray, ids: np.ndarray, x: np.ndarray):
        """Search one sorted run of the index; return the best (query, id, score) found."""
        bound, found = self.bound.copy(), [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        cuts = np.unique(np.concatenate([np.arange(0, len(ids), ANNULUS), np.flatnonzero(np.diff(pivot)) + 1, [len(ids)]]))
        near = []
        for a, b in zip(cuts, cuts[1:]):
            own = self.to_pivot[:, pivot[a]]
            near.append(np.maximum(np.maximum(distance[a] - own, own - distance[b - 1]), 0))
        for i in np.argsort([gap.mean() for gap in near], kind="stable"):
            limit = np.maximum(self.reach2 - 2 * bound, 0)
            open_ = np.flatnonzero(near[i] ** 2 <= limit * (1 + 1e-9) + 1e-3)
            if not len(open_):
                continue
            a, b = cuts[i], cuts[i + 1]
            score = self.x[open_] @ x[a:b].T
            score[self.ids[open_, None] == ids[a:b]] = -np.inf
            row, column = np.nonzero((score >= bound[open_, None]) & (score > -np.inf))
            found.append((open_[row], ids[a + column], score[row, column]))
            if b - a >= self.k:
                bound[open_] = np.maximum(bound[open_], np.partition(score, -self.k, 1)[:, -self.k])
            if sum(len(f[0]) for f in found) > 1_000_000:
                found = [_best(*map(np.concatenate, zip(*found)), self.k)]
        return _best(*map(np.concatenate, zip(*found)), self.k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each query's ``k`` largest inner products: ``query_id, rank, key, score``.

    Both tables hold integer vectors (``integer_vector``) whose inner products
    stay below 2**53. Every row but the query's own is a candidate; fewer
    candidates than ``k`` give fewer rows. Rows with a NULL key or vector take
    no part, and a missing component counts as 0.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("x")).where("id is not null and x is not null")
    norm2 = F.aggregate("x", F.lit(0.0), lambda a, b: a + b.cast("double") * b)
    width, radius2 = rows.agg(F.max(F.size("x")), F.max(norm2)).first()
    empty = rows.sparkSession.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score bigint")
    if width is None:
        return empty
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    sample_ids, sample = drawn["id"].to_numpy(), _matrix(drawn["x"].combine_chunks(), width)
    pivots = _spread_pivots(sample)
    lifted = _lift(pivots, radius2)

    def place(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors, width)
        near = np.sqrt(np.maximum(2 * radius2 - 2 * (x @ pivots.T + _lift(x, radius2)[:, None] * lifted), 0))
        pivot = near.argmin(1) if len(x) else np.empty(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(pivot.astype(np.int32)), pa.array(near[np.arange(len(x)), pivot])],
                                          ["pivot", "distance"])

    placed = rows.select("id", "x", F.arrow_udf(place, "pivot int, distance double")("x").alias("at"))
    index = (placed.select("id", "x", "at.pivot", "at.distance").repartitionByRange("pivot", "distance", "id")
             .sortWithinPartitions("pivot", "distance", "id").checkpoint())
    asked = queries.select(F.col(key).alias("id"), F.col(vector).alias("x")).where("id is not null and x is not null")

    def one_pass(ids: list[int], x: list[list[int]]) -> DataFrame:
        search = _Search(np.array(ids), _matrix(pa.array(x, pa.list_(pa.int64())), max(width, *map(len, x)))[:, :width],
                         pivots, radius2, k, sample_ids, sample)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
            for batch in batches:
                own = search.visit(*(batch[c].to_numpy() for c in ("pivot", "distance", "id")), _matrix(batch["x"], width))
                best = _best(*map(np.concatenate, zip(best, own)), k)
            query, ids, score = best
            yield pa.RecordBatch.from_pydict({"query_id": search.ids[query], "id": ids, "score": score.astype(np.int64)})

        return index.mapInArrow(run, "query_id bigint, id bigint, score bigint")

    found, held = None, []
    for row in asked.toLocalIterator():
        held.append(row)
        if len(held) == QUERIES:
            part = one_pass(*map(list, zip(*held)))
            found, held = part if found is None else found.union(part), []
    if held:
        part = one_pass(*map(list, zip(*held)))
        found = part if found is None else found.union(part)
    if found is None:
        return empty
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(
        "vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return top_k(rows, rows.where("vec_id % 50 = 0"), 5)
