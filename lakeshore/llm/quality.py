"""Choosing training documents by importance resampling.

Two generative models of hashed word unigrams and bigrams are counted, one over
documents known to be good (the target) and one over the raw corpus. A
document's log importance weight is the difference of its log-likelihoods.
Adding Gumbel noise and keeping the largest sums draws documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.text_arrays import ngrams, row_ranges, slices, words
from lakeshore.llm.totals import corpus_counts, running_total

BINS = 1 << 16
#: Labelled documents the target model is fitted on, at most; chosen by a hash of their id.
TARGET_ROWS = 20_000
KEEP = 0.75
#: Every text is weighed as if it had this many words, so that length alone decides nothing.
WEIGHED_WORDS = 100
SMOOTHING = 0.5


def _features(texts: pa.Array):
    """Yield each row's number and the bins of its words and word pairs."""
    for first, data, bounds in slices(texts):
        row, _, _, hashes = words(data, bounds)
        at, pairs = ngrams(row, hashes, 2)
        one, two = row_ranges(row, len(bounds) - 1), row_ranges(row[at], len(bounds) - 1)
        hashes, pairs = ((x >> np.uint64(48)).astype(np.int64) for x in (hashes, pairs))
        for i in range(len(bounds) - 1):
            yield first + i, np.concatenate([hashes[one[i]:one[i + 1]], pairs[two[i]:two[i + 1]]])


def log_ratios(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log-probability of every bin in the target texts minus that in all texts."""
    marked = docs.join(F.broadcast(target.select(key, F.lit(True).alias("_target"))), key, "left")

    def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        good = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
        for i, bins in _features(batch.column(0)):
            np.add.at(counts[0], bins, 1)
            if good[i]:
                np.add.at(counts[1], bins, 1)

    counts = corpus_counts(marked.select(text, "_target"), add, (2, BINS)) + SMOOTHING
    shares = np.log(counts / counts.sum(1, keepdims=True))
    return (shares[1] - shares[0]).astype(np.float32)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """A text's log importance weight; 0 for NULL and for texts without words."""
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for i, bins in _features(texts):
            if len(bins):
                out[i] = WEIGHED_WORDS * ratios[bins].mean()
        return pa.array(out)
    return F.arrow_udf(weigh, "double")(text)


def resample(docs: DataFrame, weight: Column, keep: float = KEEP, key: str = "doc_id") -> DataFrame:
    """Add ``log_weight`` and ``selected``, true for the drawn share ``keep`` of the rows.

    The noise comes from a hash of the key, so reruns draw the same rows.
    """
    uniform = (F.pmod(F.xxhash64(key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = docs.withColumn("log_weight", weight).withColumn("_rank", -(F.col("log_weight") - F.log(-F.log(uniform))))
    drawn = drawn.checkpoint()
    coarse = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor("_rank")))
    fine = F.floor((F.col("_rank") - F.floor("_rank")) * 256)
    ranked = running_total(drawn, "_before", F.lit(1), [coarse, fine], [F.col("_rank"), F.col(key)])
    rows = drawn.select(F.count(F.lit(1))).scalar()
    return ranked.withColumn("selected", F.col("_before") < F.floor(rows * keep)).drop("_before", "_rank")


def document_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's importance weight and whether the sample holds it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    target = labels.where("quality = 1 and toxic = 0").orderBy(F.xxhash64("doc_id")).limit(TARGET_ROWS)
    ratios = log_ratios(docs, target)
    return resample(docs.select("doc_id", log_weight(F.col("text"), ratios).alias("w")), F.col("w")).drop("w")
