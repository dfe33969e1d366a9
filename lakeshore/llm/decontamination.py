"""Benchmark decontamination: find training documents that hold test items.

The test items form an inverted index with BM25 weights. Every passage of every
training document is a query against it. An item's weights are scaled so that a
passage holding all of its words scores 1; items from ``MIN_SCORE`` on are
retrieved, and a hit counts if the passage also repeats the word order of both
the item's question and its answer. Case and punctuation attached to words are
ignored on both sides.

Postings are grouped into blocks of items, each with the largest weight a word
has in it. Passages, and then blocks, whose sum of largest weights stays below
the threshold are skipped, which loses no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.text_arrays import ngrams, row_ranges, slices, words

MIN_SCORE = 0.7
MIN_OVERLAP = 0.6
K1, B = 1.2, 0.75
PASSAGE_WORDS = 128
BLOCK_ITEMS = 16
#: Items whose index is sent to the executors at once; more items take more passes.
INDEX_ITEMS, INDEX_CHARS = 20_000, 20_000_000

_ATTACHED = r"(?<=[\p{L}\p{M}\p{N}])\p{P}++|(?<!\p{P})\p{P}++(?=[\p{L}\p{M}\p{N}])"

HITS = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class ItemIndex:
    """Postings by word: ``item`` and ``weight`` from ``start[word]`` on, and the same per block."""

    ids: np.ndarray
    vocabulary: np.ndarray
    start: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    block_start: np.ndarray
    block: np.ndarray
    block_weight: np.ndarray
    largest: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]
    passage: int


def folded(text: Column) -> Column:
    """The text in one case, with spaces for punctuation that touches letters or digits.

    Punctuation that stands alone stays a word. Upper case comes first, since some
    letters, such as the German sharp s, only have a common form there. (Spark drops
    an ``upper`` directly inside ``lower``.)
    """
    return F.lower(F.regexp_replace(F.upper(text), _ATTACHED, " "))


def _hashed(texts: list[str]) -> list[np.ndarray]:
    out = []
    for _, data, bounds in slices(pa.array(texts, pa.string())):
        row, _, _, hashes = words(data, bounds)
        out += np.split(hashes, row_ranges(row, len(bounds) - 1)[1:-1])
    return out


def _order(hashes: np.ndarray) -> np.ndarray:
    """The part's word triples, or its single words if it has fewer than three."""
    return ngrams(np.zeros(len(hashes), np.int64), hashes, 3 if len(hashes) >= 3 else 1)[1]


def _csr(word: np.ndarray, count: int) -> np.ndarray:
    return np.searchsorted(word, np.arange(count + 1))


def build_index(ids: list[int], questions: list[str], answers: list[str | None],
                frequency: dict[int, int], items: int, mean_words: float) -> ItemIndex:
    """Index items; ``frequency`` says in how many of all ``items`` each word's hash occurs.

    An item without an answer is split in the middle of its words.
    """
    asked, answered = _hashed(questions), _hashed([a or "" for a in answers])
    parts = [(q, a) if len(a) else (q[:(len(q) + 1) // 2], q[(len(q) + 1) // 2:] if len(q) > 1 else q)
             for q, a in zip(asked, answered)]
    whole = [np.concatenate([q, a]) for q, a in zip(asked, answered)]
    hashes, item, weight = [], [], []
    for i, own in enumerate(whole):
        term, tf = np.unique(own, return_counts=True)
        n = np.array([frequency.get(int(t), 1) for t in term], float)
        score = np.log(1 + (items - n + 0.5) / (n + 0.5)) * tf * (K1 + 1) / (
            tf + K1 * (1 - B + B * len(own) / max(mean_words, 1)))
        hashes.append(term)
        item.append(np.full(len(term), i, np.int32))
        weight.append(score / max(score.sum(), 1e-9))
    hashes, item, weight = (np.concatenate(x) for x in (hashes, item, weight))
    vocabulary, word = np.unique(hashes, return_inverse=True)
    order = np.lexsort((item, word))
    word, item, weight = word[order], item[order], weight[order]
    key = word.astype(np.int64) << 32 | item // BLOCK_ITEMS
    head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    size = len(vocabulary)
    return ItemIndex(
        np.array(ids, np.int64), vocabulary, _csr(word, size), item, weight,
        _csr(word[head], size), item[head] // BLOCK_ITEMS, np.maximum.reduceat(weight, head) if size else weight,
        np.maximum.reduceat(weight, _csr(word, size)[:-1]) if size else weight,
        [(_order(q), _order(a)) for q, a in parts],
        max(PASSAGE_WORDS, 2 * max((len(w) for w in whole), default=0)))


def _gather(start: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Positions of all postings of some words."""
    size = start[own + 1] - start[own]
    return np.repeat(start[own] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())


def _retrieve(index: ItemIndex, own: np.ndarray) -> Iterator[tuple[int, float]]:
    """Items that score at least ``MIN_SCORE`` for a passage's distinct words."""
    at = _gather(index.block_start, own)
    bound = np.bincount(index.block[at], index.block_weight[at])
    if bound.max(initial=0) < MIN_SCORE:
        return
    at = _gather(index.start, own)
    at = at[bound[index.item[at] // BLOCK_ITEMS] >= MIN_SCORE]
    score = np.bincount(index.item[at], index.weight[at])
    for item in np.flatnonzero(score >= MIN_SCORE):
        yield int(item), float(score[item])


def _hits(index: ItemIndex, texts: pa.Array) -> pa.Array:
    found: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
    half = index.passage // 2
    for first, data, bounds in slices(texts):
        row, _, _, hashes = words(data, bounds)
        if not len(row) or not len(index.vocabulary):
            continue
        begin = row_ranges(row, len(bounds) - 1)
        cell = (np.arange(len(row)) - begin[row]) // half
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (cell[1:] != cell[:-1])])
        cell = np.cumsum(new) - 1
        starts = np.append(np.flatnonzero(new), len(row))
        word = np.minimum(np.searchsorted(index.vocabulary, hashes), len(index.vocabulary) - 1)
        known = np.flatnonzero(index.vocabulary[word] == hashes)
        pairs = np.unique(cell[known] * len(index.vocabulary) + word[known])
        in_cell, word = np.divmod(pairs, len(index.vocabulary))
        reach = np.bincount(in_cell, index.largest[word], minlength=len(starts))
        edges = row_ranges(in_cell, len(starts))
        follows = row[starts[1:-1]] == row[starts[1:-1] - 1]
        reach[:-2][follows] += reach[1:-1][follows]
        for c in np.flatnonzero(reach[:len(starts) - 1] >= MIN_SCORE):
            last = c + 1 + (c < len(follows) and follows[c])
            grams = None
            for item, score in _retrieve(index, np.unique(word[edges[c]:edges[last]])):
                if grams is None:
                    passage = hashes[starts[c]:starts[last]]
                    flat = np.zeros(len(passage), np.int64)
                    grams = np.concatenate([ngrams(flat, passage, n)[1] for n in (1, 3)])
                question, answer = (float(np.isin(part, grams).mean()) if len(part) else 1.0
                                    for part in index.parts[item])
                hit = (score, question, answer)
                own = found[first + row[starts[c]]]
                if min(question, answer) >= MIN_OVERLAP and hit > own.get(item, ()):
                    own[item] = hit
    return pa.array([[dict(zip(("item_id", "score", "question_overlap", "answer_overlap"),
                               (int(index.ids[i]), *hit))) for i, hit in sorted(own.items())] for own in found],
                    pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                        ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])))


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of at most ``INDEX_ITEMS`` items, read from the cluster one after another."""
    terms = F.filter(F.split(F.concat_ws(" ", "question", "answer"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    worded = items.withColumn("terms", terms)
    total, mean = worded.agg(F.count("*"), F.avg(F.size("terms"))).first()
    per_word = worded.select("item_id", F.explode(F.array_distinct("terms")).alias("term")).withColumn(
        "n", F.lit(1)).groupBy("term").agg(F.sum("n").alias("n"))
    known = worded.select("item_id", "question", "answer", F.explode_outer(F.array_distinct("terms")).alias("term")
                          ).join(per_word, "term", "left").groupBy("item_id", "question", "answer").agg(
        F.collect_list(F.struct("term", "n")).alias("terms"))
    held, chars = [], 0
    for row in known.toLocalIterator():
        held.append(row)
        chars += len(row.question or "") + len(row.answer or "")
        if len(held) >= INDEX_ITEMS or chars >= INDEX_CHARS:
            yield _index(held, total, mean)
            held, chars = [], 0
    if held:
        yield _index(held, total, mean)


def _index(rows: list, total: int, mean: float) -> ItemIndex:
    counts = {t.term: t.n for r in rows for t in r.terms if t.term}
    frequency = dict(zip((int(h[0]) for h in _hashed(list(counts))), counts.values()))
    return build_index([r.item_id for r in rows], [r.question or "" for r in rows], [r.answer for r in rows],
                       frequency, total, mean or 0.0)


def benchmark_hits(text: Column, items: DataFrame) -> Column:
    """The test items that a whole text holds, with scores: an array, empty for clean texts.

    ``items`` has ``item_id``, ``question`` and ``answer``; items without words,
    and NULL or empty texts, match nothing.
    """
    items = items.where("item_id is not null").select(
        "item_id", folded(F.coalesce("question", F.lit(""))).alias("question"), folded(F.col("answer")).alias("answer"))
    found = [F.arrow_udf(lambda texts, index=index: _hits(index, texts), HITS)(folded(text)) for index in _indexes(items)]
    return F.concat(*found) if found else F.array().cast(HITS)


def benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(
        "item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its score and overlaps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    hits = docs.select("doc_id", F.explode(benchmark_hits(F.col("text"), benchmark_items(spark, sf_dir))).alias("hit"))
    return hits.select("doc_id", "hit.*")
