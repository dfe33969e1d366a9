"""From raw documents to sharded training data, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that the
next one reads: texts in a known language, one document per group of near
duplicates, no benchmark passages, sources mixed by a curriculum, and shards
along a Hilbert curve that keep the curriculum's order. All stages but the last return the columns of ``docs``.

Rows with NULL or empty texts have no language and leave in the first stage.
Columns that a stage doesn't know travel along, whatever their names.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.decontamination import benchmark_hits, benchmark_items
from lakeshore.llm.language import clear_score, fit, held_out, identify
from lakeshore.llm.mixing import curriculum, mix, training_order
from lakeshore.llm.near_duplicates import one_per_class
from lakeshore.llm.sharding import hilbert_shards
from lakeshore.llm.totals import running_total
from lakeshore.session import fresh_dir
from lakeshore.sources.tables import stage

SHARDS = 8


def _shielded(docs: DataFrame) -> DataFrame:
    """Columns renamed so that none can clash with a working column."""
    return docs.toDF(*[f"in_{c}" for c in docs.columns])


def _restored(work: DataFrame, docs: DataFrame) -> list:
    return [work[f"in_{c}"].alias(c) for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told.

    A text counts as ambiguous below the score that labelled texts kept from
    training reach. It stays if its own label agrees with the guess or names a
    language the model doesn't know. Without any labels, all texts with letters stay.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    kept_back = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    model = fit(lettered.where(~kept_back))
    if not model.languages:
        return lettered
    guess = identify(F.col("text"), model, clear_score(lettered.where(kept_back & F.col("lang").isNotNull()), model))
    labelled = (guess["language"] == F.col("lang")) | ~F.col("lang").isin(model.languages)
    return lettered.where(~guess["ambiguous"] | F.coalesce(labelled, F.lit(False)))


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    kept = one_per_class(_shielded(docs), "in_doc_id", "in_text")
    return kept.select(_restored(kept, docs))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return docs.where(F.size(benchmark_hits(F.col("text"), benchmark_items(spark, source_dir))) == 0)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix takes them.

    The order is that of the rows: written as files, they keep it from file to file.
    """
    work = _shielded(docs)
    mixed = training_order(mix(work, curriculum(work, "in_source"), "in_doc_id", "in_source", "in_text"))
    return mixed.select(_restored(mixed, docs))


def _with_places(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Shielded columns and each row's file and place in it; tables that aren't read from files are written first."""
    places = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    columns = [F.col(f"`{c}`").alias(f"in_{c}") for c in docs.columns]
    try:
        return docs.select(*columns, *places)
    except AnalysisException:
        return stage(spark, docs, "corpus").select(*columns, *places)


def sharded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in shards along source, language and length, each in training order.

    ``position`` is a row's place in training, told by the order of the files and
    of the rows in them, and ``slot`` its place in its ``shard``. Such columns of
    ``docs`` are replaced. Shards read side by side so give the whole curriculum.
    Each numbering reads its input several times, so it is written before the next one builds on it.
    """
    docs = docs.drop("position", "shard", "slot")
    placed = _with_places(spark, docs)
    facts = placed.select("_file", "_row", *(keys := ["in_source", "in_lang", "in_n_chars"]))
    ordered = running_total(facts, "position", F.lit(1), [F.col("_file"), F.shiftright("_row", 12)], [F.col("_row")])
    numbered = hilbert_shards(stage(spark, ordered, "order"), keys, SHARDS, "position")
    shards = stage(spark, numbered.drop("slot"), "shards")
    slots = running_total(shards, "slot", F.lit(1), [F.shiftright("position", 20), F.shiftright("position", 10)],
                          [F.col("position")], ["shard"]).drop(*keys)
    work = placed.join(slots, ["_file", "_row"])
    return work.select(*_restored(work, docs), "position", "shard", "slot").repartitionByRange(
        "shard", "slot").sortWithinPartitions("shard", "slot")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each on the last one's written result."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
