"""The curriculum reaches the shards: order, spread repeats and changing shares."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline
from lakeshore.llm import mixing


def test_shards_follow_the_curriculum(spark, sf_small, tmp_path):
    rng = random.Random(1)
    docs = [(i, " ".join(["word"] * rng.randint(5, 40)), rng.choice(["en", "de"]), "abc"[i % 3], i, "clash") for i in range(900)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint, position string")
    corpus_pipeline.mixed_sources(spark, table, sf_small).write.parquet(str(tmp_path / "mixed"))
    mixed = spark.read.parquet(str(tmp_path / "mixed"))
    assert mixed.columns == table.columns
    rows = corpus_pipeline.sharded(spark, mixed, sf_small).collect()
    assert sorted(r.position for r in rows) == list(range(mixed.count()))

    shards, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.position):
        assert r.slot == len(shards[r.shard])
        shards[r.shard].append(r.doc_id)
        places[r.doc_id].append(r.position)
    assert len(shards) == corpus_pipeline.SHARDS and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    repeats = [p for p in places.values() if len(p) > 1]
    assert repeats and all(b - a > 10 for a, b in repeats)

    # A source's words per phase stand in the ratio of its schedule's weights.
    words = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        words[r.source][r.position * 3 // len(rows)] += len(r.text.split())
    for source, weights in zip("ab", mixing.CURRICULUM):
        early, _, late = words[source]
        assert abs(early / (early + late) - weights[0] / (weights[0] + weights[2])) < 0.12


def test_tables_that_are_not_files_can_be_sharded(spark, sf_small):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [(1, "a", None, None, None), (1, "a", None, None, None), (None, None, "en", "x", 0)]
    assert sorted(r.position for r in corpus_pipeline.sharded(spark, spark.createDataFrame(rows, schema), sf_small).collect()) == [0, 1, 2]
    assert corpus_pipeline.sharded(spark, spark.createDataFrame([], schema), sf_small).count() == 0


def test_mixing_replaces_columns_of_its_own_names(spark):
    docs = spark.createDataFrame([(i, "a b c", "xy"[i % 2]) for i in range(20)], "doc_id int, text string, source string")
    clash = docs.selectExpr("*", "'old' target", "'old' schedule", "'old' source_size", "'old' size", "'kept' other")
    columns = ["doc_id", "size", "source_size", "target", "taken", "positions"]
    want, found = (mixing.mix(d, mixing.curriculum(docs)) for d in (docs, clash))
    assert "other" in found.columns
    assert sorted(found.select(columns).collect()) == sorted(want.select(columns).collect())


def test_mixed_documents_come_in_the_order_of_their_first_use(spark, tmp_path):
    docs = [(i, "word " * (i % 7 + 1), "abc"[i % 3]) for i in range(300)]
    spark.createDataFrame(docs, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    first = [r.positions[0] if r.positions else 2 for r in mixing.document_mix(spark, str(tmp_path)).collect()]
    assert len(first) == 300 and 2 in first and first == sorted(first)
