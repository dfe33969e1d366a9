"""Mixing sources to target weights that change during training.

Every source has a schedule of relative weights over equal phases of training.
The schedule's integral is the source's share of the tokens; documents fill that
share in a fixed random order, again from the start once the source is used up.
A document's training position is the time at which its source's cumulative
demand reaches it, found by inverting the integrated schedule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.totals import running_total

BUDGET = 1.5
MAX_REPEATS = 2
#: Weights per phase (early, middle, late); their means are 3, 1 and 2.
CURRICULUM = [[4.5, 3.0, 1.5], [0.5, 1.0, 1.5], [2.0, 2.0, 2.0]]
WORD = r"[^\x20\x09-\x0D]+"


def total_weight(schedule: Column) -> Column:
    """The schedule's integral over the whole training time."""
    return F.aggregate(schedule, F.lit(0.0), lambda a, b: a + b) / F.size(schedule)


def time_of_share(schedule: Column, share: Column) -> Column:
    """When (0 to 1) a source has used ``share`` (0 to 1) of its tokens."""
    zero = F.struct(F.lit(0.0).alias("t"), (share * total_weight(schedule) * F.size(schedule)).alias("left"))

    def phase(state: Column, weight: Column) -> Column:
        used = F.least(state["left"], weight)
        return F.struct((state["t"] + F.when(weight > 0, used / weight).otherwise(
            F.when(state["left"] > 0, 1.0).otherwise(0.0))).alias("t"), (state["left"] - used).alias("left"))

    return F.aggregate(schedule, zero, phase, lambda state: state["t"] / F.size(schedule))


def curriculum(docs: DataFrame, source: str = "source") -> DataFrame:
    """``source`` and ``schedule``: the sources in code-point order take the schedules in turn."""
    turn = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    schedules = F.array(*[F.array(*map(F.lit, phases)) for phases in CURRICULUM])
    return docs.select(source).distinct().select(
        source, F.get(schedules, turn % len(CURRICULUM)).alias("schedule"))


def targets(sources: DataFrame, budget: float = BUDGET, repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: tokens each source gives to a mix of ``budget`` times all tokens.

    ``sources`` has a row per source with ``source_size`` and ``schedule``. No source
    gives more than ``repeats`` times its size; what it can't give is shared out
    again by weight. So each source gives the smaller of its limit and its weight
    times one common rate, and the rate is the largest that some set of sources
    at their limits calls for.
    """
    weighed = sources.withColumns({"_weight": total_weight(F.col("schedule")),
                                   "_limit": (F.col("source_size") * repeats).cast("double")})
    full = Window.orderBy(F.col("_limit") / F.col("_weight"), "_limit").rowsBetween(
        Window.unboundedPreceding, -1)
    at_limit = weighed.select("_weight", "source_size", F.coalesce(F.sum("_limit").over(full), F.lit(0.0)).alias("given"),
                              F.coalesce(F.sum("_weight").over(full), F.lit(0.0)).alias("gone"))
    total = at_limit.select(F.struct(F.sum("source_size").alias("size"), F.sum("_weight").alias("weight"))
                            .alias("total")).scalar()
    rate = at_limit.select(F.max((total["size"] * budget - F.col("given")) / (total["weight"] - F.col("gone")))
                           .alias("rate")).scalar()
    return weighed.withColumn("target", F.least("_limit", F.col("_weight") * rate)).drop("_weight", "_limit")


def mix(docs: DataFrame, schedules: DataFrame, key: str = "doc_id", source: str = "source",
        text: str = "text") -> DataFrame:
    """Add what the mix takes of every document.

    ``size`` is the text's word count (NULL: 0), ``source_size`` and ``target`` are
    its source's, ``taken`` counts the words taken with repeats, and ``positions``
    lists the training time of each repeat, from 0 to 1. A document is taken as a
    whole, when its middle lies within its source's target. Documents without a
    source form a source of their own. Columns of these names in ``docs`` are replaced.
    """
    made = {"size", "source_size", "target", "taken", "positions", "schedule"} - {key, source, text}
    docs = docs.drop(*made)
    sized = docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint"))
    sources = sized.select(source, "size").groupBy(source).agg(F.sum("size").alias("source_size"))
    planned = targets(sources.withColumn("_s", F.struct(source)).join(
        schedules.select(F.struct(source).alias("_s"), "schedule"), "_s")).drop(source)
    order = F.xxhash64(key, F.crc32(F.coalesce(text, F.lit(""))))
    filled = running_total(sized.withColumn("_order", order), "_before", F.col("size"),
                           [F.shiftrightunsigned("_order", 56), F.shiftrightunsigned("_order", 48)],
                           [F.col("_order")], [source])
    known = filled.withColumn("_s", F.struct(source)).join(F.broadcast(planned), "_s")
    middle = F.col("_before") + F.col("size") / 2
    starts = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)),
                                  lambda turn: turn * F.col("source_size") + middle),
                      lambda at: at < F.col("target"))
    times = F.transform(starts, lambda at: time_of_share(F.col("schedule"), at / F.col("target")))
    return (known.withColumn("positions", times).withColumn("taken", F.size("positions") * F.col("size"))
            .drop("_s", "_order", "_before", "schedule"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per taken repeat, sorted by its training ``position``."""
    repeats = mixed.withColumn("position", F.explode("positions")).drop("positions")
    return repeats.repartitionByRange("position").sortWithinPartitions("position")


def first_use_order(mixed: DataFrame) -> DataFrame:
    """One row per document, sorted by the position at which training first takes it; unused ones come last."""
    first = F.get("positions", F.lit(0)).asc_nulls_last()
    return mixed.repartitionByRange(first).sortWithinPartitions(first)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and when; documents come in the order of their first use."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix(docs, curriculum(docs)).select("doc_id", "size", "source_size", "target", "taken", "positions")
    return first_use_order(mixed)
