"""Near-duplicate documents by weighted MinHash.

A document is its set of five-word shingles, each weighted by how often it
occurs in the text and how rare it is in the corpus. Improved consistent
weighted sampling draws ``SAMPLES`` shingles per document so that two documents
share a draw with the probability of their weighted Jaccard similarity. Draws
are banded; documents that share a band are compared with two of its members on
their whole texts, and confirmed links are joined into classes.

Members of a band that are still in different classes are then compared with each
other, unless coarse sums of their weights already rule out that they are similar.
Equal texts are put together first, and members of one class need no more
comparisons, so large groups of copies cost little more than their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.components import components
from lakeshore.llm.text_arrays import mix, ngrams, row_ranges, slices, words
from lakeshore.llm.totals import corpus_counts

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SAMPLES, BAND_ROWS = 64, 4
#: A shingle found nowhere else weighs up to this much more than one found everywhere.
#: Kept small: what a large family of edited copies shares is common because of the family.
RARITY = 0.25
#: Shingles are dealt into this many parts, whose weights bound a similarity from above.
PARTS = 128
#: About how many members of a band are held against as many others at once.
BLOCK = 512
_BINS = 1 << 16
_DRAWS = 1 << 16
_LEVELS_PER_E = 16


def shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each row's distinct shingle hashes and their counts; a short text is one shingle."""
    for first, data, bounds in slices(texts):
        row, _, _, hashes = words(data, bounds)
        at, grams = ngrams(row, hashes, SHINGLE_WORDS)
        by_word, by_gram = row_ranges(row, len(bounds) - 1), row_ranges(row[at], len(bounds) - 1)
        for i in range(len(bounds) - 1):
            own = grams[by_gram[i]:by_gram[i + 1]]
            if not len(own) and by_word[i] < by_word[i + 1]:
                own = mix(np.bitwise_xor.reduce(mix(
                    hashes[by_word[i]:by_word[i + 1]]
                    + np.arange(by_word[i + 1] - by_word[i], dtype=np.uint64)), keepdims=True))
            yield first + i, *np.unique(own, return_counts=True)


def document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many documents hold each shingle, in two tables of hashed bins.

    The first row's first entry is the number of documents. Bins are shared by
    many shingles, so each is read as its surplus over the average bin.
    """
    def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for _, own, _ in shingles(batch.column(0)):
            counts[0] += np.bincount((own & np.uint64(_BINS - 1)).astype(np.int64), minlength=_BINS)
            counts[1] += np.bincount((own >> np.uint64(48)).astype(np.int64), minlength=_BINS)
            counts[2, 0] += 1

    return corpus_counts(docs.select(text), add, (3, _BINS))


class Weigher:
    """Weights of shingles: count in the text times a bounded rarity."""

    def __init__(self, frequencies: np.ndarray):
        documents = max(1, int(frequencies[2, 0]))
        surplus = np.maximum(frequencies[:2] - frequencies[:2].mean(1, keepdims=True), 0)
        rarity = np.log((1 + documents) / (1 + np.minimum(surplus, documents))) / np.log(1 + documents)
        self.rarity = rarity.astype(np.float32)

    def __call__(self, own: np.ndarray, counts: np.ndarray) -> np.ndarray:
        rarity = np.maximum(self.rarity[0][(own & np.uint64(_BINS - 1)).astype(np.int64)],
                            self.rarity[1][(own >> np.uint64(48)).astype(np.int64)])
        return counts * (1 + RARITY * rarity)


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    return rng.gamma(2, 1, _DRAWS), np.log(rng.gamma(2, 1, _DRAWS)), rng.uniform(0, 1, _DRAWS)


@lru_cache(maxsize=1024)
def _race(level: int) -> np.ndarray:
    """For one weight level, the value each variate triple enters the minimum with."""
    r, log_c, beta = _variates()
    t = np.floor(level / _LEVELS_PER_E / r + beta)
    return (log_c - r * (t - beta) - r).astype(np.float32)


def weighted_samples(own: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``SAMPLES`` consistent draws: the same shingle at the same weight step gives the same draw.

    A draw's random variates come from a fixed table, at a place that the
    shingle's hash and the draw's number decide.
    """
    levels = np.rint(np.log(weights) * _LEVELS_PER_E).astype(np.int64)
    start, step = own.astype(np.uint32), (own >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    draws = np.arange(SAMPLES, dtype=np.uint32)[:, None]
    least, winner, place = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.int64), np.zeros(SAMPLES, np.int64)
    for level in np.unique(levels):
        members = np.flatnonzero(levels == level)
        for part in np.array_split(members, 1 + len(members) // 4096):
            at = (start[part] + step[part] * draws) >> np.uint32(16)
            value = _race(int(level))[at]
            best = value.argmin(1)
            value, at = (x[np.arange(SAMPLES), best] for x in (value, at))
            better = value < least
            least[better], winner[better], place[better] = value[better], part[best[better]], at[better]
    r, _, beta = _variates()
    t = np.floor(levels[winner] / _LEVELS_PER_E / r[place] + beta[place]).astype(np.int64)
    return mix(own[winner] ^ mix(t.astype(np.uint64)))


def _signature(weigh: Weigher):
    """A text's bands, and the weight of its shingles in each of ``PARTS`` parts."""
    def signature(texts: pa.Array) -> pa.Array:
        out: list = [None] * len(texts)
        parts = np.zeros((len(texts), PARTS), np.float32)
        for i, own, counts in shingles(texts):
            if len(own):
                weights = weigh(own, counts)
                parts[i] = np.bincount((own >> np.uint64(20)).astype(np.int64) % PARTS, weights, PARTS)
                drawn = weighted_samples(own, weights).reshape(-1, BAND_ROWS)
                places = np.arange(1, drawn.size + 1, dtype=np.uint64).reshape(drawn.shape)
                out[i] = mix(np.bitwise_xor.reduce(mix(drawn + places), axis=1)).view(np.int64)
        sums = pa.ListArray.from_arrays(np.arange(0, parts.size + 1, PARTS, dtype=np.int32), parts.ravel())
        return pa.StructArray.from_arrays([pa.array(out, pa.list_(pa.int64())), sums], ["bands", "parts"])
    return F.arrow_udf(signature, "struct<bands: array<bigint>, parts: array<float>>")


def _similarity(weigh: Weigher):
    """Weighted Jaccard similarity of two text columns, on all their shingles."""
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        repeats = right.dictionary_encode()
        known = [(own, weigh(own, n)) for _, own, n in shingles(repeats.dictionary)]
        out = np.zeros(len(left))
        for i, a, n in shingles(left):
            wa, (b, wb) = weigh(a, n), known[repeats.indices[i].as_py()]
            _, at, bt = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            shared = np.minimum(wa[at], wb[bt]).sum()
            out[i] = shared / max(wa.sum() + wb.sum() - shared, 1e-9)
        return pa.array(out)
    return F.arrow_udf(similarity, "double")


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs of texts to compare, ``member`` and ``head``: two per member and band at most.

    One head is the band's smallest text. The other is its hub, the text whose own
    bands hold the most texts: what edited copies have in common is the text they
    were made from, and they may be less alike among themselves than to it.
    """
    banded = texts.select("leader", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("leader").alias("least"), F.count("*").alias("n")).where("n > 1")
    seats = banded.join(shared, "band")
    standing = seats.groupBy("leader").agg(F.sum("n").alias("standing"))
    hubs = seats.join(standing, "leader").groupBy("band").agg(
        F.max_by("leader", F.struct("standing", "leader")).alias("hub"))
    pairs = seats.join(hubs, "band").select("leader", F.explode(F.array("least", "hub")).alias("other"))
    return pairs.where("leader != other").select(
        F.greatest("leader", "other").alias("member"), F.least("leader", "other").alias("head")).distinct()


def _possible(block: pa.Table) -> pa.Table:
    """Pairs of a block's members in different classes whose weights allow a link.

    What two texts share in a part is at most the smaller of their weights there.
    A pair is returned only for the first band it shares.
    """
    block = block.combine_chunks()
    parts, bands = (block[c].combine_chunks().flatten().to_numpy().reshape(len(block), -1) for c in ("parts", "bands"))
    group = block["class"].combine_chunks().dictionary_encode().indices.to_numpy()
    seat, band = block["seat"].to_numpy(), block["band"][0].as_py()
    within = block["low"][0].as_py() == block["high"][0].as_py()
    total, left, right = parts.sum(1, dtype=float), [], []
    for i in range(len(block) - 1):
        j = np.arange(i + 1, len(block))
        j = j[(group[j] != group[i]) & (within | (seat[j] != seat[i]))]
        j = j[np.minimum(total[j], total[i]) >= (SIMILARITY - 1e-4) * np.maximum(total[j], total[i])]
        same = bands[j] == bands[i]
        j = j[bands[i][same.argmax(1)] == band] if len(j) else j
        shared = np.minimum(parts[j], parts[i]).sum(1, dtype=float)
        j = j[shared >= (SIMILARITY - 1e-4) * (total[j] + total[i] - shared)]
        left.append(np.full(len(j), i))
        right.append(j)
    left, right = (np.concatenate([np.empty(0, np.int64), *x]) for x in (left, right))
    return pa.table({"member": block["leader"].take(pa.array(left)), "head": block["leader"].take(pa.array(right))})


def _open_pairs(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs of texts that share a band, are in different classes and may be similar.

    Large bands are cut into blocks, and every two blocks meet in a group of their own.
    """
    key = texts.schema["leader"].dataType.simpleString()
    own = texts.join(classes.withColumnRenamed("id", "leader"), "leader", "left").select(
        "leader", F.coalesce("component", "leader").alias("class"), F.explode("bands").alias("band"))
    open_bands = own.groupBy("band").agg(
        F.min("class").alias("least"), F.max("class").alias("most"), F.count("*").alias("n")).where(
        "least < most").select("band", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    seats = own.join(open_bands, "band").withColumn("seat", F.pmod(F.xxhash64("leader"), "blocks"))
    met = seats.join(texts.select("leader", "bands", "parts"), "leader").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return met.select("leader", "class", "band", "bands", "parts", "seat", F.least("seat", "other").alias("low"),
                      F.greatest("seat", "other").alias("high")).groupBy("band", "low", "high").applyInArrow(
        _possible, f"member {key}, head {key}").select(
        F.greatest("member", "head").alias("member"), F.least("member", "head").alias("head"))


def _compared(docs: DataFrame, pairs: DataFrame, weigh: Weigher) -> DataFrame:
    """The pairs with the similarity of their whole texts."""
    return (docs.withColumnsRenamed({"id": "member", "text": "left"})
            .join(pairs.hint("shuffle_hash"), "member")
            .join(docs.withColumnsRenamed({"id": "head", "text": "right"}), "head")
            .select("head", "member", _similarity(weigh)("left", "right").alias("similarity")))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every document: ``key`` and ``class_id``, its smallest member.

    Documents are linked when their texts are equal or their weighted Jaccard
    similarity is at least ``SIMILARITY``; classes are the connected components.
    A NULL text and a text without words are like no other, unless equal texts
    repeat. Rows repeated under one key give one row; rows without a key none.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    weigh = Weigher(document_frequencies(docs))
    signed = docs.select("id", F.sha2("text", 256).alias("same"), _signature(weigh)("text").alias("signature")
                         ).checkpoint()
    first = signed.where("same is not null").groupBy("same").agg(
        F.min("id").alias("leader"), F.count("*").alias("n"), F.first("signature").alias("signature")
    ).select("same", "leader", "n", "signature.*")
    copies = signed.join(first.where("n > 1").select("same", "leader"), "same").where("id > leader")

    checked = _compared(docs, _candidates(first), weigh).checkpoint()
    similar = F.col("similarity") >= SIMILARITY
    classes = components(checked.where(similar).select("head", "member").union(copies.select("leader", "id")))
    further = _open_pairs(first, classes).join(checked, ["head", "member"], "left_anti").checkpoint()
    if not further.isEmpty():
        links = _compared(docs, further, weigh).where(similar).select("head", "member")
        classes = components(links.union(classes.select("component", "id")))
    return signed.select("id").distinct().join(classes, "id", "left").select(
        F.col("id").alias(key), F.coalesce("component", "id").alias("class_id"))


def one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep each class's smallest document, once; documents without a key all stay."""
    kept = near_duplicate_classes(docs, key, text).where(F.col(key) == F.col("class_id")).select(key)
    keyed = docs.where(F.col(key).isNotNull()).join(kept.hint("shuffle_hash"), key, "left_semi")
    turn = F.row_number().over(Window.partitionBy(key).orderBy(text))
    once = keyed.withColumn("_turn", turn).where("_turn = 1").drop("_turn")
    return once.unionByName(docs.where(F.col(key).isNull()))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
