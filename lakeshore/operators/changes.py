"""Operators over change feeds: high-water marks, late rows, current state.

A change feed holds one row per captured insert (``I``), update (``U``) or
delete (``D``), each stamped with its extraction instant and delivering sync.
The rules here decide which rows an incremental load sees and which row
represents each key afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FLOOR_TS = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)

OP, TS, SYNC = "_op", "_extracted_at", "_sync_id"


def sync_marks(df: DataFrame, sync_col: str = SYNC, ts_col: str = TS) -> DataFrame:
    """High-water mark each sync's load applies: the greatest extraction time of
    any earlier sync, or 1900-01-01 for the first.

    Returns one row per sync (``sync_col``, ``mark``, ``sync_max``). The input is
    reduced to one row per sync before the running maximum, so the window works
    on a table whose size is the number of deliveries, not the number of rows.
    """
    per_sync = df.groupBy(sync_col).agg(F.max(ts_col).alias("sync_max"))
    before = Window.orderBy(sync_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_sync.select(
        sync_col,
        F.coalesce(F.max("sync_max").over(before), F.lit(FLOOR_TS)).alias("mark"),
        "sync_max",
    )


def with_mark(df: DataFrame, sync_col: str = SYNC, ts_col: str = TS) -> DataFrame:
    """Attach each row's high-water mark as ``_mark``.

    The mark table has one row per sync (a daily delivery), so it is broadcast.
    """
    marks = sync_marks(df, sync_col, ts_col).select(sync_col, F.col("mark").alias("_mark"))
    return df.join(F.broadcast(marks), on=sync_col, how="left")


def not_late(df: DataFrame, sync_col: str = SYNC, ts_col: str = TS) -> DataFrame:
    """Rows an incremental load picks up: strictly after their sync's mark."""
    return with_mark(df, sync_col, ts_col).where(F.col(ts_col) > F.col("_mark")).drop("_mark")


def late_rows(df: DataFrame, sync_col: str = SYNC, ts_col: str = TS) -> DataFrame:
    """Rows stamped at or before their sync's mark, which a load never sees.

    Adds the applied ``mark`` column.
    """
    return (with_mark(df, sync_col, ts_col)
            .where(F.col(ts_col) <= F.col("_mark"))
            .withColumnRenamed("_mark", "mark"))


def _null_safe_key_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def latest_per_key(df: DataFrame, keys: Sequence[str], payload: Sequence[str],
                   tie_break: Sequence[Column] = (), ts_col: str = TS,
                   op_col: str = OP, also: dict[str, Column] | None = None) -> DataFrame:
    """Current row per key when the latest extraction wins.

    Rows at or before a key's latest delete are ignored, so the key's state is
    decided by its latest row: a delete there (also one that ties with another
    row at the same instant) removes the key; otherwise that row, with ties
    broken by ``tie_break`` ascending, is kept. This is a plain ``min`` over a
    struct, so Spark combines it map-side and a hot key never reaches one task
    whole. ``also`` adds further aggregates over all of the key's rows.
    Returns ``keys + payload + also``.
    """
    also = also or {}
    rank = F.struct(
        (-F.unix_micros(F.col(ts_col))).alias("_t"),
        F.when(F.col(op_col) == "D", 0).otherwise(1).alias("_d"),
        *[c.alias(f"_tb{i}") for i, c in enumerate(tie_break)],
        *[F.col(c).alias(c) for c in payload if c != ts_col],
    )
    best = df.groupBy(*keys).agg(F.min(rank).alias("_best"),
                                 *[agg.alias(n) for n, agg in also.items()])
    # The extraction time is shuffled once only, as part of the rank.
    values = [F.timestamp_micros(-F.col("_best._t")) if c == ts_col else F.col(f"_best.{c}") for c in payload]
    return (best.where(F.col("_best._d") == 1)
            .select(*keys, *[v.alias(c) for c, v in zip(payload, values)], *also))


def best_after_last_delete(df: DataFrame, keys: Sequence[str], payload: Sequence[str],
                           preference: Sequence[Column], ts_col: str = TS,
                           op_col: str = OP, also: dict[str, Column] | None = None) -> DataFrame:
    """Current row per key when a preference other than recency decides.

    Rows at or before the key's latest delete are ignored; among the remaining
    non-delete rows the first by ``preference`` (ascending) wins, and a key with
    none left is absent. ``also`` adds aggregates over the remaining rows.
    Only deletes are gathered by key; the remaining rows are combined in each task
    before they meet, so a key may hold any share of all rows.
    Returns ``keys + payload + also``.
    """
    also = also or {}
    deletes = df.where(F.col(op_col) == "D").groupBy(*[F.col(k).alias(f"_d_{k}") for k in keys]).agg(
        F.max(ts_col).alias("_last_d"))
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in keys])
    live = (df.where(F.col(op_col) != "D").join(deletes, same_key, "left")
            .where(F.col("_last_d").isNull() | (F.col(ts_col) > F.col("_last_d"))))
    rank = F.struct(*[c.alias(f"_p{i}") for i, c in enumerate(preference)],
                    *[F.col(c).alias(c) for c in payload])
    best = live.groupBy(*keys).agg(F.min(rank).alias("_best"),
                                   *[agg.alias(n) for n, agg in also.items()])
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload], *also)


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str],
                ignore: Sequence[str] = ()) -> DataFrame:
    """Keys whose row was ``added``, ``removed`` or ``changed`` between two versions of a table.

    Both versions hold a key once at most; NULL equals NULL in keys and columns,
    and the ``ignore`` columns don't count. Returns ``keys`` and ``change``.
    """
    row = F.struct(*[c for c in old.columns if c not in (*keys, *ignore)])
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    before, after = old.select(*keys, row.alias("_old")), new.select(*keys, row.alias("_new"))
    # Plain equality makes use of tables that are stored in buckets of their keys.
    both = before.where(whole).join(after.where(whole), list(keys), "full_outer")
    sides = before.where(~whole).withColumn("_new", F.lit(None)).unionByName(
        after.where(~whole).withColumn("_old", F.lit(None)))
    both = both.unionByName(sides.groupBy(*keys).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new")))
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        *keys, F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
        .otherwise("changed").alias("change"))


def state_by_step(df: DataFrame, keys: Sequence[str], step_col: str, payload: Sequence[str],
                  preference: Sequence[Column], ts_col: str = TS,
                  op_col: str = OP) -> DataFrame:
    """Each key's state after every step (a run, or an instant) that touched it.

    Applies the rule of :func:`best_after_last_delete` to every prefix of the
    key's rows, where a prefix ends at a step. Rows are first reduced to one per
    ``(key, step)``: whether the step deletes, and its best row after its last
    delete. A running count of deleting steps then splits the key's history
    into segments, and a running ``min`` inside each segment gives the state.
    Returns ``keys, step_col, state`` where ``state`` is a struct of
    ``payload`` that is NULL while the key is absent.
    """
    w_step = Window.partitionBy(*keys, step_col)
    last_d = F.max(F.when(F.col(op_col) == "D", F.col(ts_col))).over(w_step)
    rank = F.struct(*[c.alias(f"_p{i}") for i, c in enumerate(preference)],
                    *[F.col(c).alias(c) for c in payload])
    marked = df.withColumn("_last_d", last_d)
    counted = F.when((F.col(op_col) != "D")
                     & (F.col("_last_d").isNull() | (F.col(ts_col) > F.col("_last_d"))), rank)
    per_step = marked.groupBy(*keys, step_col).agg(
        F.max(F.col("_last_d").isNotNull()).alias("_deletes"),
        F.min(counted).alias("_best"))
    order = Window.partitionBy(*keys).orderBy(step_col)
    seg = F.sum(F.col("_deletes").cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = Window.partitionBy(*keys, "_seg").orderBy(step_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_state = (per_step.withColumn("_seg", seg)
                  .withColumn("_state", F.min("_best").over(running)))
    return with_state.select(
        *keys, step_col,
        F.when(F.col("_state").isNotNull(),
               F.struct(*[F.col(f"_state.{c}").alias(c) for c in payload])).alias("state"))


def step_intervals(states: DataFrame, keys: Sequence[str], step_col: str) -> DataFrame:
    """Turn per-step states into validity intervals ``[step, next_step)``.

    ``next_step`` is NULL for the last step of a key. Steps where the key is
    absent end the previous interval and produce no row.
    """
    nxt = F.lead(step_col).over(Window.partitionBy(*keys).orderBy(step_col))
    return (states.withColumn("next_step", nxt)
            .where(F.col("state").isNotNull())
            .select(*keys, F.col(step_col).alias("from_step"), "next_step", "state"))
