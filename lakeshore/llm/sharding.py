"""Shards cut from a Hilbert curve over several metadata columns.

Each column is quantised into levels of about equal size, the levels are a cell
in a grid, and rows are ordered by the cell's place on the Hilbert curve. A run
of the curve covers a compact part of the grid, so every shard has narrow ranges
in all columns at once and readers can skip files by any of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.llm.totals import running_total
from lakeshore.sources.tables import stage

LEVEL_BITS = 4
SALTS = 256
#: Grids of up to this many cells have their places on the curve looked up; a row of the lookup takes 16 bytes.
GRID_CELLS = 1 << 16


def text_levels(df: DataFrame, name: str, bits: int) -> DataFrame:
    """One row, ``starts``: the smallest string of each level in use, with the level.

    Distinct strings are ordered whole and placed by the rows that hold them. They
    are written once in ranges, so that each range is added up by a task of its own.
    """
    held = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("text")).agg(F.count(F.lit(1)).alias("held"))
    ranges = stage(df.sparkSession, held.repartitionByRange("text").withColumn("range", F.spark_partition_id()), "levels")
    placed = running_total(ranges, "ahead", F.col("held"), [F.col("range")], [F.col("text")])
    middle = F.col("ahead") + F.col("held") / 2
    level = F.floor(middle * (1 << bits) / ranges.select(F.sum("held")).scalar()).cast("int")
    starts = placed.groupBy(level.alias("level")).agg(F.min("text").alias("text"))
    return starts.agg(F.collect_list(F.struct("text", "level")).alias("starts"))


def levels(df: DataFrame, by: Sequence[str], bits: int) -> DataFrame:
    """Add ``_levels``: each column's equal-frequency level, 0 to 2**bits - 1; NULL is level 0."""
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    texts = [isinstance(df.schema[c].dataType, T.StringType) for c in by]
    cuts = {f"_cuts{i}": text_levels(df, c, bits).scalar() if text else df.select(
        F.percentile_approx(F.col(c).cast("double"), steps, 1000)).scalar() for i, (c, text) in enumerate(zip(by, texts))}

    def level(i: int) -> Column:
        value = F.col(by[i])
        if texts[i]:
            reached = F.filter(f"_cuts{i}", lambda start: start["text"] <= value)
            return F.coalesce(F.array_max(F.transform(reached, lambda start: start["level"])), F.lit(0))
        below = F.size(F.filter(f"_cuts{i}", lambda cut: cut < value.cast("double")))
        return F.greatest(F.coalesce(below, F.lit(0)), F.lit(0))

    return df.withColumns(cuts).withColumn("_levels", F.array(*map(level, range(len(by))))).drop(*cuts)


def curve_index(point: Column, axes: int, bits: int) -> Column:
    """Hilbert index of a point, an array of ``axes`` integers below 2**bits.

    From the highest bit down, the lower bits are reflected or swapped so that
    each sub-cube is entered where the last one was left; a Gray code then orders
    the sub-cubes, and the bits of all axes are interleaved.
    """
    turns = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(axis).alias("axis"))
                      for bit in range(bits - 1, 0, -1) for axis in range(axes)])

    def bit_of(value: Column, bit: Column) -> Column:
        return F.call_function("shiftright", value, bit).bitwiseAND(F.lit(1))

    def orient(point: Column, turn: Column) -> Column:
        first, own = F.get(point, F.lit(0)), F.get(point, turn["axis"])
        low = F.call_function("shiftleft", F.lit(1), turn["bit"]) - 1
        is_set = bit_of(own, turn["bit"]) == 1
        change = F.when(is_set, low).otherwise(first.bitwiseXOR(own).bitwiseAND(low))
        return F.transform(point, lambda x, i: F.when(i == 0, x.bitwiseXOR(change)).when(
            (i == turn["axis"]) & ~is_set, x.bitwiseXOR(change)).otherwise(x))

    def interleave(point: Column) -> Column:
        gray = F.transform(point, lambda _, i: F.aggregate(
            F.slice(point, F.lit(1), i + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b)))
        down = F.array(*[F.lit(bit) for bit in range(bits - 1, -1, -1)])
        turn = F.aggregate(down, F.lit(0), lambda sum_, bit: F.when(
            (bit > 0) & (bit_of(F.element_at(gray, -1), bit) == 1),
            sum_.bitwiseXOR(F.call_function("shiftleft", F.lit(1), bit) - 1)).otherwise(sum_))
        digits = F.flatten(F.transform(down, lambda bit: F.transform(
            gray, lambda x: bit_of(x.bitwiseXOR(turn), bit))))
        return F.aggregate(digits, F.lit(0).cast("bigint"), lambda sum_, digit: sum_ * 2 + digit)

    return F.aggregate(turns, point, orient, interleave)


def with_curve(cells: DataFrame, axes: int, bits: int) -> DataFrame:
    """Replace ``_levels`` by ``_curve``, the cell's place on the curve.

    Every cell of a small grid is placed once, not once per row.
    """
    if 1 << axes * bits > GRID_CELLS:
        return cells.withColumn("_curve", curve_index(F.col("_levels"), axes, bits)).drop("_levels")
    part = [F.shiftright("_cell", bits * (axes - 1 - i)).bitwiseAND((1 << bits) - 1).cast("int") for i in range(axes)]
    grid = cells.sparkSession.range(1 << axes * bits).withColumnRenamed("id", "_cell").select(
        "_cell", curve_index(F.array(*part), axes, bits).alias("_curve"))
    cell = sum((F.get("_levels", F.lit(i)).cast("bigint") * (1 << bits * (axes - 1 - i)) for i in range(axes)), F.lit(0))
    return cells.withColumn("_cell", cell).join(F.broadcast(grid), "_cell").drop("_cell", "_levels")


def hilbert_shards(df: DataFrame, by: Sequence[str], shards: int, tie: str) -> DataFrame:
    """Add ``shard`` and ``slot``: runs of the curve whose row counts differ by one at most.

    Rows of one cell are spread by a hash of ``tie``, so a cell that holds a large
    share of the rows is still numbered by many tasks. NULL sorts first in every
    column. With fewer rows than shards, some shards are empty.
    """
    placed = with_curve(levels(df, by, LEVEL_BITS), len(by), LEVEL_BITS)
    salt = F.pmod(F.xxhash64(tie), F.lit(SALTS))
    numbered = running_total(placed, "_place", F.lit(1), [F.col("_curve"), salt], [F.col(tie), *map(F.col, by)])
    rows = df.select(F.count(F.lit(1))).scalar()
    shard = F.floor(F.col("_place") * shards / rows)
    return (numbered.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_place") - F.ceil(F.col("shard") * rows / F.lit(shards)))
            .drop("_place", "_curve"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as its own folder of Parquet files, in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards along source, language and length."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source", "lang", "n_chars",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    sharded = hilbert_shards(docs, ["source", "lang", "n_chars"], 8, "doc_id")
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
