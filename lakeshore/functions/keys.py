"""Gap-free surrogate keys without a single-partition window.

``row_number().over(Window.orderBy(...))`` numbers a whole table in one task.
Here rows are grouped into buckets by columns that never decrease along the
sort order (a date, an id range, a text prefix). The bucket sizes form a small
table whose running sum gives each bucket's offset; rows are then numbered
inside their bucket in parallel. The result equals the global row number.

With two or more bucket columns the running sum is itself split: totals per
first-level bucket (one row per date, say) are summed in order, and the
offsets of the finer buckets inside each first-level bucket are summed in
parallel, so no task ever holds the whole bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def surrogate_key(df: DataFrame, order_by: Sequence[Column | str], name: str,
                  buckets: Sequence[Column], partition_by: Sequence[str] = (), large: bool = False) -> DataFrame:
    """Add ``name``: 1..N in ``order_by`` order (ascending, NULLs first).

    ``buckets`` must be non-decreasing along ``order_by`` (NULLs first), for
    example ``[order_date, substring(order_id, 1, 9)]`` for a sort by
    ``(order_date, order_id, ...)``. With ``partition_by`` the numbering
    restarts in each group. ``order_by`` should be a total order for a
    deterministic result. For a ``large`` table with far fewer buckets than rows, each
    task holds its buckets' offsets in memory, which saves sorting the rows to meet them.
    """
    bnames = [f"_bk{i}" for i in range(len(buckets))]
    group = [*partition_by, *bnames]
    own = [*map(F.col, partition_by), *buckets]
    sizes = df.groupBy(*[c.alias(n) for n, c in zip(group, own)]).agg(F.count(F.lit(1)).alias("_bn"))
    offsets = bucket_offsets(sizes, list(partition_by), bnames).select(F.struct(*group).alias("_bk"), "_off")
    offsets = offsets.hint("shuffle_hash") if large else offsets
    # One value that is never NULL: the join and the window then share a single shuffle. It is
    # worked out from the row's own columns, so the shuffled rows don't hold it as well.
    joined = df.join(offsets, F.struct(*[c.alias(n) for n, c in zip(group, own)]) == F.col("_bk"))
    # No two buckets of a group share an offset, and it is compared faster than the bucket.
    inside = Window.partitionBy("_off", "_bk").orderBy(*[_asc(c) for c in order_by])
    return (joined.withColumn(name, (F.col("_off") + F.row_number().over(inside)).cast("long"))
            .select(*df.columns, name))


def bucket_offsets(sizes: DataFrame, partition_by: list[str], bnames: list[str]) -> DataFrame:
    """Rows before each bucket (exclusive running sum of ``_bn`` in bucket order)."""
    def running(df: DataFrame, part: list[str], order: list[str], value: str) -> Column:
        w = (Window.partitionBy(*part).orderBy(*[_asc(b) for b in order])
             .rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(F.sum(value).over(w), F.lit(0))

    if len(bnames) == 1:
        return sizes.select(*partition_by, *bnames,
                            running(sizes, partition_by, bnames, "_bn").alias("_off"))
    top, rest = bnames[0], bnames[1:]
    totals = sizes.groupBy(*partition_by, top).agg(F.sum("_bn").alias("_tn"))
    top_off = totals.select(*partition_by, top,
                            running(totals, partition_by, [top], "_tn").alias("_top_off"))
    inner = sizes.select(*partition_by, *bnames,
                         running(sizes, [*partition_by, top], rest, "_bn").alias("_in_off"))
    cond = [inner[c].eqNullSafe(top_off[c]) for c in [*partition_by, top]]
    return inner.join(top_off, cond, "inner").select(
        *[inner[c] for c in [*partition_by, *bnames]],
        (inner["_in_off"] + top_off["_top_off"]).alias("_off"))


def id_bucket(c: Column | str, width: int = 4096) -> Column:
    """Order-preserving bucket of an integer id: ``floor(id / width)``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(width)).cast("long")
