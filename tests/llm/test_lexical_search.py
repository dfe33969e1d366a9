"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from lakeshore.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranked(docs, queries, k):
    counts = [(key, Counter(_terms(text))) for key, text in docs if _terms(text)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(queries):
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in _terms(text)}
        scores = []
        for key, c in counts:
            length = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t, w in weights.items() if c[t])
            if score > 0:
                scores.append((-score, key))
        out += [(item, place, key, -score) for place, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _found(result):
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("k", [1, 50])
def test_ranks_like_scoring_every_document(spark, odd_dir, k):
    docs, items = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    items = items.where("item_id is not null")
    want = _ranked([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], k)
    assert _found(lexical_search.rank(docs, items, k)) == want


def test_odd_rows_ties_and_several_batches(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 2)
    monkeypatch.setattr(lexical_search, "DOCUMENTS", 3)
    docs = [(7, "Same text"), (3, "same TEXT"), (5, None), (6, ""), (8, "-- !"), (9, "word " * 9000 + "rare"),
            (2, "é ß 💥 text"), (1, "word")]
    queries = [(1, "text"), (1, "text"), (2, "rare word word"), (3, None), (4, "unknown"), (5, "É ß 💥"), (6, "same_text")]
    found = lexical_search.rank(spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "1 rank", "2 score"),
                                spark.createDataFrame(queries, "item_id int, text string"), 2)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert _found(found) == _ranked(docs, queries, 2)


def test_nothing_to_search(spark):
    some, none = spark.createDataFrame([(1, "a b")], "id int, text string"), spark.createDataFrame([], "id int, text string")
    for docs, queries in ((some, none), (none, some)):
        assert lexical_search.rank(docs, queries, 5, key="id", query_key="id").toDF("q", "rank", "id", "score").count() == 0
