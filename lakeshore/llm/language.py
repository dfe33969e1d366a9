"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
hashed byte trigrams tells the languages whose bit is set from the others. A
text's language is the one whose codeword lies nearest to the predicted bits,
weighing each bit's loss by how reliably it separates that language.

Trigram counts cover every labelled row. The model holds one row of
``BINS`` counts per language, however large the corpus is.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.text_arrays import slices
from lakeshore.llm.totals import corpus_counts

BINS = 1 << 14
SMOOTHING = 0.5
AMBIGUOUS_BELOW = 0.1
#: Share of rightly guessed texts that a threshold learned from them may call ambiguous.
LEFT_OUT = 0.001
_FOLD = np.full(256, 32, np.uint32)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)

GUESS = "language string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """``codes``: languages x bits, +1 or -1. ``weights``: trigram bins x bits."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def _trigram_counts(texts: pa.Array):
    """Yield each row's number and its trigram counts; letters are case-folded in ASCII."""
    for first, data, bounds in slices(texts):
        folded = np.concatenate([_FOLD[data], np.full(2, 32, np.uint32)])
        grams = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
        bins = (grams * np.uint32(0x9E3779B1)) >> np.uint32(18)
        bins[grams == 0x202020] = 0
        for i in range(len(bounds) - 1):
            yield first + i, np.bincount(bins[bounds[i]:max(bounds[i], bounds[i + 1] - 2)],
                                         minlength=BINS)


def codewords(languages: int) -> np.ndarray:
    """A codeword per language: every split of few languages, else random well-spread bits."""
    if languages <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(0, languages - 1))]
        return np.array([s for s in splits if -1 in s] or [()], np.int8).reshape(-1, languages).T
    rng = np.random.default_rng(7)
    bits = int(np.ceil(10 * np.log2(languages)))
    drawn = (rng.choice(np.array([-1, 1], np.int8), (languages, bits)) for _ in range(200))

    def closest(codes: np.ndarray) -> int:
        return int((codes.astype(int) @ codes.T - 2 * bits * np.eye(languages, dtype=int)).max())

    return min((c for c in drawn if (abs(c.sum(0)) < languages).all()), key=closest)


def fit(rows: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Learn from all rows with a label. The labels must be few: languages, not keys."""
    rows = rows.where(F.col(label).isNotNull()).select(F.col(text).alias("t"), F.col(label).alias("l"))
    languages = sorted(r[0] for r in rows.select("l").distinct().collect())
    if not languages:
        return LanguageModel([], *[np.zeros((0, 0))] * 3)
    index = {name: i for i, name in enumerate(languages)}

    def add(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        labels = [index[name] for name in batch.column(1).to_pylist()]
        for i, grams in _trigram_counts(batch.column(0)):
            counts[labels[i]] += grams

    counts = corpus_counts(rows, add, (len(languages), BINS)) + SMOOTHING
    counts[:, 0] = SMOOTHING
    share = counts / counts.sum(1, keepdims=True)
    codes = codewords(len(languages))
    on, off = ((codes == side).astype(float) for side in (1, -1))
    weights = (np.log(on.T @ share / np.maximum(on.sum(0), 1)[:, None])
               - np.log(off.T @ share / np.maximum(off.sum(0), 1)[:, None])).T
    trust = np.maximum(codes * (share @ weights), 1e-3)
    return LanguageModel(languages, codes, weights.astype(np.float32),
                         trust / np.maximum(trust.sum(1, keepdims=True), 1e-9))


def identify(text: Column, model: LanguageModel, ambiguous_below: float = AMBIGUOUS_BELOW) -> Column:
    """Guess the language of whole texts: a struct of language, score and ambiguity.

    ``score`` (0 to 1) says how much farther the second-best codeword is. A text
    that is NULL or has no letter is ``und`` with score 0, as is every text when
    the model knows no language.
    """
    def guess(texts: pa.Array) -> pa.Array:
        best = np.zeros(len(texts), np.int32)
        score = np.zeros(len(texts))
        for i, grams in _trigram_counts(texts):
            grams[0] = 0
            bits = grams.astype(np.float32) @ model.weights / max(1, grams.sum())
            loss = (model.trust * np.exp(-model.codes * bits)).sum(1)
            order = np.argsort(loss, kind="stable")[:2]
            best[i] = order[0]
            score[i] = 1.0 if len(order) < 2 else (loss[order[1]] - loss[order[0]]) / loss[order].sum()
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays(
            [names, pa.array(score), pa.array(score < ambiguous_below)],
            ["language", "score", "ambiguous"])

    unknown = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"),
                       F.lit(True).alias("ambiguous"))
    if not model.languages:
        return unknown
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(known, F.arrow_udf(guess, GUESS)(text)).otherwise(unknown)


def clear_score(rows: DataFrame, model: LanguageModel, text: str = "text", label: str = "lang") -> float:
    """The score that nearly all rightly guessed texts of ``rows`` reach; ``rows`` are not the training rows."""
    guessed = rows.select(F.col(label).alias("l"), identify(F.col(text), model).alias("g"))
    right = F.when(F.col("g.language") == F.col("l"), F.col("g.score"))
    least = guessed.agg(F.percentile_approx(right, LEFT_OUT, 10_000)).first()[0]
    return AMBIGUOUS_BELOW if least is None else least


def held_out(key: Column) -> Column:
    """One row in five, chosen by its key, is kept from training."""
    return F.crc32(key.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, with the rows kept from training marked."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    guessed = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                          identify(F.col("text"), model).alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.language").alias("lang_pred"),
                          F.col("guess.score").alias("score"), F.col("guess.ambiguous").alias("ambiguous"))
