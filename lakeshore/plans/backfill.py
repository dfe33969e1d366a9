"""What every daily run of a schedule did, computed in one pass.

Replaying months of daily refreshes one by one costs a Spark application per
day. Here every silver table's state after each run comes from the change
feed directly (see :func:`lakeshore.plans.history.run_states`), and per-run
results are derived from those states:

* row counts per run use difference arrays (+1 where a key's interval starts,
  -1 where it ends) summed over the run calendar, so no table is expanded to
  one row per key and run;
* a product version's end date hangs on its neighbour, so versions of one raw key are
  swept from the newest to the oldest, and an interval is cut where the
  neighbour's start changes;
* fact rows per run are lines present times matching current versions, per
  product number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lakeshore.operators.changes import TS, not_late, state_by_step
from lakeshore.plans.history import (backfill_snapshot, counts_from_intervals, run_calendar,
                                     run_states)
from lakeshore.plans.schedule import DEFAULT_SCHEDULE, TODAY, RunSchedule
from lakeshore.plans.silver import SPECS, cleaned_rows
from lakeshore.sources.bronze import read_bronze
from lakeshore.sources.tables import stage

SILVER_NAMES = list(SPECS)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def with_end_dates_by_run(intervals: DataFrame, runs: int) -> DataFrame:
    """Cut product intervals where a run moves their end date, and add ``prd_end_date``.

    ``intervals`` has ``prd_id, from_step, next_step, _raw_key, prd_start_date`` and
    any other columns. The versions of a raw key (NULL is one) are read from the
    greatest id down, next to one array that holds, for every run, the start date
    of the version read last. So memory doesn't grow with a key's versions.
    """
    columns = [c for c in intervals.columns if c not in ("from_step", "next_step")]
    schema = T.StructType([*(intervals.schema[c] for c in columns), T.StructField("from_step", T.IntegerType()),
                           T.StructField("next_step", T.IntegerType()), T.StructField("prd_end_date", T.DateType())])
    arrow = to_arrow_schema(schema)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, following = object(), np.empty(0)
        for batch in batches:
            rows, first, end, moved = [], [], [], []
            starts = batch["prd_start_date"].cast(pa.int32()).to_pylist()
            for row, (key, a, b, start) in enumerate(zip(*(batch[c].to_pylist() for c in ("_raw_key", "from_step", "next_step")), starts)):
                if key != group:
                    group, following = key, np.full(runs, np.nan)
                held = following[a:b]
                changes = np.flatnonzero((held[1:] != held[:-1]) & ~(np.isnan(held[1:]) & np.isnan(held[:-1]))) + a + 1
                for x, y in zip([a, *changes.tolist()], [*changes.tolist(), b]):
                    rows.append(row)
                    first.append(x)
                    end.append(y)
                    moved.append(None if np.isnan(following[x]) else int(following[x]) - 1)
                following[a:b] = np.nan if start is None else start
            cut = batch.select(columns).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*cut.columns, pa.array(first, pa.int32()), pa.array(end, pa.int32()),
                                              pa.array(moved, pa.int32()).cast(pa.date32())], schema=arrow)

    in_order = intervals.repartition("_raw_key").sortWithinPartitions("_raw_key", F.desc("prd_id"), "from_step")
    return in_order.mapInArrow(sweep, schema)


def product_intervals(spark: SparkSession, source_dir: str, schedule: RunSchedule,
                      today: dt.date = TODAY) -> DataFrame:
    """Silver products by the runs that hold them, with the end date they have in these runs.

    ``next_step`` is the first run that no longer holds the row, ``schedule.runs`` if all do.
    """
    spec = SPECS["silver_product_info"]
    held = run_states(read_bronze(spark, source_dir, spec.source), spec, schedule, today,
                      payload=[c for c in spec.columns if c != "prd_id"] + [TS, "_raw_key"])
    return with_end_dates_by_run(held.select("prd_id", "from_step", F.coalesce(
        "next_step", F.lit(schedule.runs)).alias("next_step"), "state.*"), schedule.runs)


def product_history_by_run(spark: SparkSession, source_dir: str, schedule: RunSchedule = DEFAULT_SCHEDULE,
                           today: dt.date = TODAY) -> DataFrame:
    """Current product versions with the runs that had them under the same number, category and cost."""
    current = product_intervals(spark, source_dir, schedule, today).where("prd_end_date is null").select(
        "prd_id", "from_step", "next_step", F.struct(
            F.col("prd_key").alias("product_number"), F.col("cat_id").alias("category_id"),
            F.col("prd_cost").alias("product_cost")).alias("state"))
    in_order = Window.partitionBy("prd_id").orderBy("from_step")
    goes_on = (F.lag("next_step").over(in_order) == F.col("from_step")) & (F.lag("state").over(in_order) == F.col("state"))
    series = current.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_series", F.sum("_new").over(in_order))
    merged = series.groupBy("prd_id", "_series").agg(
        F.first("state").alias("state"), F.min("from_step").alias("a"), F.max("next_step").alias("b"))
    return merged.select(F.col("prd_id").alias("product_id"), "state.*", schedule.run_ts("a").alias("current_from"),
                         F.when(F.col("b") < schedule.runs, schedule.run_ts("b")).alias("current_to"))


def daily_refresh_counts(spark: SparkSession, source_dir: str,
                         schedule: RunSchedule = DEFAULT_SCHEDULE, today: dt.date = TODAY
                         ) -> DataFrame:
    """Row count of every silver, gold and history table after each run."""
    parts = []
    intervals = {}
    for name, spec in SPECS.items():
        iv = run_states(read_bronze(spark, source_dir, spec.source), spec, schedule, today)
        intervals[name] = iv
        parts.append(counts_from_intervals(spark, iv, schedule)
                     .withColumn("table_name", F.lit(name)))
    parts.append(counts_from_intervals(spark, intervals["silver_customer_info"], schedule)
                 .withColumn("table_name", F.lit("dim_customers")))
    current = product_intervals(spark, source_dir, schedule, today).where(
        F.col("prd_end_date").isNull()).select(F.col("prd_key").alias("pn"), "from_step", "next_step")
    parts.append(counts_from_intervals(spark, current, schedule)
                 .withColumn("table_name", F.lit("dim_products")))
    versions = counts_from_intervals(spark, current, schedule, group=["pn"]).withColumnRenamed(
        "rows", "versions")
    sales = intervals["silver_sales_info"].select(
        F.col("sales_prd_key").alias("pn"), "from_step", "next_step")
    lines = counts_from_intervals(spark, sales, schedule, group=["pn"])
    fact = (lines.join(versions, ["run", "pn"], "left")
            .groupBy("run").agg(F.sum(F.col("rows") * F.greatest(
                F.coalesce("versions", F.lit(0)), F.lit(1))).alias("rows"))
            .withColumn("table_name", F.lit("fact_orders")))
    parts.append(fact)
    snap = backfill_snapshot(spark, source_dir, schedule, today)
    opened = snap.select(F.datediff(F.to_date("valid_from"),
                                    F.lit(schedule.first_run_ts.date())).alias("run"))
    snap_counts = (run_calendar(spark, schedule)
                   .join(opened.groupBy("run").agg(F.count(F.lit(1)).alias("n")), "run", "left")
                   .select("run", F.sum(F.coalesce("n", F.lit(0))).over(
                       Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0))
                       .alias("rows"))
                   .withColumn("table_name", F.lit("dim_customers_snapshot")))
    parts.append(snap_counts)
    names = spark.createDataFrame([(n,) for n in [*SILVER_NAMES, "dim_customers", "dim_products",
                                                  "fact_orders", "dim_customers_snapshot"]],
                                  "table_name string")
    grid = names.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(schedule.runs - 1))))
    allc = _union([p.select("run", "table_name", F.col("rows").cast("long")) for p in parts])
    return (grid.join(allc, ["run", "table_name"], "left")
            .select(schedule.run_ts(F.col("run")).alias("run_ts"), "table_name",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Table row counts after each daily run, computed from the change feeds in one pass."""
    return daily_refresh_counts(spark, source_dir)


def revenue_restatements(spark: SparkSession, source_dir: str,
                         schedule: RunSchedule = DEFAULT_SCHEDULE, today: dt.date = TODAY
                         ) -> DataFrame:
    """Closed months whose revenue or line count a daily run changed, before and after.

    Every state of an order line adds to its month when a run loads it and
    subtracts again when a later run replaces it; running totals of these
    changes give each month's figures after every run that touched it.
    """
    spec = SPECS["silver_sales_info"]
    lines = run_states(read_bronze(spark, source_dir, spec.source), spec, schedule, today)
    amount = F.coalesce("state.sales_amount", F.lit(0))
    steps = F.array(*[F.struct(F.col(step).alias("run"), (amount * sign).alias("revenue"), F.lit(sign).alias("lines"))
                      for step, sign in (("from_step", 1), ("next_step", -1))])
    moves = (lines.where("state.sales_order_date is not null")
             .select(F.trunc("state.sales_order_date", "month").alias("order_month"), F.inline(steps))
             .where("run is not null").groupBy("order_month", "run")
             .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")))
    so_far = Window.partitionBy("order_month").orderBy("run")
    totals = moves.select("*", *[F.sum(c).over(so_far).alias(f"{c}_after") for c in ("revenue", "lines")])
    run_ts = schedule.run_ts(F.col("run"))
    closed = F.add_months("order_month", 1).cast("timestamp") <= run_ts
    return totals.where((F.col("run") > 0) & closed & ((F.col("revenue") != 0) | (F.col("lines") != 0))).select(
        run_ts.alias("run_ts"), "order_month",
        (F.col("revenue_after") - F.col("revenue")).alias("revenue_before"), "revenue_after",
        (F.col("lines_after") - F.col("lines")).alias("lines_before"), "lines_after")


# ---------------------------------------------------------------- run deltas

def _key_text(keys: list[str]) -> F.Column:
    return F.to_json(F.struct(*keys))


def change_rows(spark: SparkSession, source_dir: str, schedule: RunSchedule = DEFAULT_SCHEDULE,
                today: dt.date = TODAY) -> DataFrame:
    """One row per silver key a run inserted, updated or removed.

    Columns: ``run, table_name, key (JSON), change``. A key's state only
    changes at runs where it has rows, so consecutive per-step states of the
    key are compared; products also change when a neighbouring version moves
    their end date, so their intervals are cut there.
    """
    parts = []
    for name, spec in SPECS.items():
        if name == "silver_product_info":
            continue
        rows = (cleaned_rows(not_late(read_bronze(spark, source_dir, spec.source)), spec, today)
                .withColumn("_run", schedule.first_run(spec.source))
                .where(F.col("_run") < schedule.runs))
        payload = [c for c in spec.columns if c not in spec.keys] + [TS]
        pref = spec.preference() if spec.preference else (
            [-F.unix_micros(F.col(TS))] + spec.tie_break())
        st = state_by_step(rows, spec.keys, "_run", payload, pref)
        w = Window.partitionBy(*spec.keys).orderBy("_run")
        prev = F.lag("state").over(w)
        change = (F.when(F.col("state").isNotNull() & prev.isNull(), "inserted")
                  .when(F.col("state").isNull() & prev.isNotNull(), "removed")
                  .when(~F.col("state").eqNullSafe(prev), "updated"))
        parts.append(st.select(F.col("_run").alias("run"), F.lit(name).alias("table_name"),
                               _key_text(spec.keys).alias("key"), change.alias("change"))
                     .where(F.col("change").isNotNull()))
    cols = [c for c in SPECS["silver_product_info"].columns if c != "prd_id"] + ["prd_end_date", TS]
    held = product_intervals(spark, source_dir, schedule, today).select(
        "prd_id", "from_step", "next_step", F.struct(*cols).alias("s"))
    w = Window.partitionBy("prd_id").orderBy("from_step")
    goes_on = F.coalesce(F.lag("next_step").over(w) == F.col("from_step"), F.lit(False))
    came = F.when(~goes_on, "inserted").when(F.lag("s").over(w) != F.col("s"), "updated")
    stays = F.coalesce(F.lead("from_step").over(w) == F.col("next_step"), F.lit(False))
    went = F.when(~stays & (F.col("next_step") < schedule.runs), "removed")
    both = held.select("prd_id", F.struct(F.col("from_step").alias("run"), came.alias("change")).alias("_came"),
                       F.struct(F.col("next_step").alias("run"), went.alias("change")).alias("_went")).select(
        "prd_id", F.inline(F.array("_came", "_went")))
    parts.append(both.select("run", F.lit("silver_product_info").alias("table_name"),
                             _key_text(["prd_id"]).alias("key"), "change")
                 .where(F.col("change").isNotNull()))
    return _union(parts)


def silver_run_deltas(spark: SparkSession, source_dir: str,
                      schedule: RunSchedule = DEFAULT_SCHEDULE) -> DataFrame:
    """Keys each daily run inserted, updated and removed per silver table.

    The change rows are written to a change table first; the counts are read
    from it. Every run and table has a row, zeros included.
    """
    changes = stage(spark, change_rows(spark, source_dir, schedule), "silver-changes")
    counts = changes.groupBy("run", "table_name").agg(
        F.count_if(F.col("change") == "inserted").alias("inserted_keys"),
        F.count_if(F.col("change") == "updated").alias("updated_keys"),
        F.count_if(F.col("change") == "removed").alias("removed_keys"))
    names = spark.createDataFrame([(n,) for n in SILVER_NAMES], "table_name string")
    grid = names.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(schedule.runs - 1))))
    return (grid.join(counts, ["run", "table_name"], "left")
            .select(schedule.run_ts(F.col("run")).alias("run_ts"), "table_name",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("inserted_keys", "updated_keys", "removed_keys")]))
