"""Corpus-wide statistics: count vectors of fixed size and running totals.

Both cover every row and stay small wherever rows meet: count vectors are added
up in each task before anything is shuffled, and running totals meet as one row
per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MERGE_TASKS = 8


def corpus_counts(df: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None],
                  shape: tuple[int, ...]) -> np.ndarray:
    """Sum a count array of a fixed ``shape`` over all rows.

    ``add(batch, counts)`` adds a batch to the task's array. Each task emits its
    array once; a few tasks add those up, and only their ``MERGE_TASKS`` arrays
    reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            add(batch, total)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_buffer(), np.int64).reshape(shape)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    parts = df.mapInArrow(count, "counts binary").repartition(MERGE_TASKS)
    rows = parts.mapInArrow(merge, "counts binary").collect()
    return sum((np.frombuffer(r[0], np.int64).reshape(shape) for r in rows),
               np.zeros(shape, np.int64))


def running_total(df: DataFrame, name: str, value: Column, buckets: Sequence[Column],
                  order_by: Sequence[Column], within: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the total of ``value`` over all rows that come before a row.

    Rows are ordered by ``buckets`` (never NULL) and, inside a bucket, by
    ``order_by``; totals restart in each group of ``within``. A window never
    spans more than one bucket: the buckets' own totals are summed level by
    level, so a group that holds most of the rows is still spread over many tasks.
    """
    levels = [f"_bucket{i}" for i in range(len(buckets))]
    group = F.struct(*within) if within else F.struct(F.lit(0))  # NULLs inside a struct are equal
    rows = df.withColumns({"_group": group, "_value": value, **dict(zip(levels, buckets))})

    def before(keys: list[str], order: list[Column]) -> Column:
        span = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_value").over(span), F.lit(0))

    sums = rows.groupBy("_group", *levels).agg(F.sum("_value").alias("_value"))
    offsets = None
    for depth in range(1, len(levels) + 1):
        keys = ["_group", *levels[:depth]]
        level = sums.groupBy(*keys).agg(F.sum("_value").alias("_value")).select(
            *keys, before(keys[:-1], [F.col(keys[-1])]).alias("_ahead"))
        if offsets is not None:
            level = level.join(offsets.withColumnRenamed("_ahead", "_above"), keys[:-1]).select(
                *keys, (F.col("_ahead") + F.col("_above")).alias("_ahead"))
        offsets = level
    inside = rows.withColumn("_inside", before(["_group", *levels], list(order_by)))
    return (inside.join(offsets, ["_group", *levels])
            .withColumn(name, F.col("_ahead") + F.col("_inside"))
            .drop("_ahead", "_inside", "_value", "_group", *levels))
