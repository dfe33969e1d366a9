"""Type-2 customer history.

Two ways to the same history:

* :func:`extend_snapshot` is the daily step. It compares the rebuilt customer
  dimension with the open history rows, closes changed or missing customers and
  opens new versions.
* :func:`backfill_snapshot` computes the history the daily runs of a
  :class:`RunSchedule` produce, in one distributed pass over the change feeds:
  each silver table's states are validity intervals over the runs, customer
  intervals are cut where the location of their key changes, and neighbouring
  pieces with equal tracked values form a version. Its ``customer_key`` is the
  number of customers before it in the run that opened it.

Validity intervals are half-open, ``[valid_from, valid_to)``; ``valid_to`` is
NULL for the open version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.cleanse import full_name
from lakeshore.functions.keys import bucket_offsets
from lakeshore.operators.changes import TS, not_late, state_by_step, step_intervals
from lakeshore.plans.gold import DIM_CUSTOMER_COLUMNS
from lakeshore.plans.schedule import DEFAULT_SCHEDULE, TODAY, RunSchedule
from lakeshore.plans.silver import SPECS, SilverSpec, cleaned_rows
from lakeshore.sources.bronze import read_bronze
from lakeshore.sources.keyed import CHANGE, with_changes

TRACKED = ["customer_marital_status", "customer_gender", "customer_country"]
_TRACKED_SOURCES = ["cst_marital_status", "cst_gender", "customer_country"]
#: Customer ids counted one by one when a version is numbered.
ID_BLOCK = 256
SNAPSHOT_COLUMNS = DIM_CUSTOMER_COLUMNS + ["valid_from", "valid_to"]


class SnapshotError(ValueError):
    """The snapshot input or run time breaks the history's invariants."""


def _differs(cols: Sequence[str], left: str, right: str) -> Column:
    out = None
    for c in cols:
        d = ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        out = d if out is None else out | d
    return out


# ---------------------------------------------------------------- daily step

def snapshot_changes(history: DataFrame, current: DataFrame, run_ts: dt.datetime,
                     key: str = "customer_id", tracked: Sequence[str] = TRACKED,
                     check: bool = True) -> DataFrame:
    """What one run changes in the history, given the complete current dimension.

    New keys open a version at ``run_ts``. An open version whose tracked columns
    differ (NULL equal to NULL) is closed at ``run_ts`` and a new one opened; an
    open version whose key is missing from ``current`` is closed. NULL keys are
    not tracked. Returns opened (``_change`` is ``added``) and closed versions
    (``changed``) and nothing else, so a run's work doesn't grow with the history.

    With ``check``, a run time earlier than the latest stored one and duplicate
    input keys are rejected. ``current`` must be the whole dimension: a key
    absent from it is treated as removed.
    """
    cur = current.where(F.col(key).isNotNull()).select(*DIM_CUSTOMER_COLUMNS)
    ts = F.lit(run_ts)
    if check:
        _reject_duplicates(cur, key)
        if not history.where(F.greatest("valid_from", "valid_to") > ts).isEmpty():
            raise SnapshotError(f"run time {run_ts} is earlier than the stored history")
    open_ = history.where(F.col("valid_to").isNull())
    joined = open_.alias("h").join(cur.alias("c"), F.col(f"h.{key}") == F.col(f"c.{key}"), "full")
    has_h, has_c = F.col(f"h.{key}").isNotNull(), F.col(f"c.{key}").isNotNull()
    changed = _differs(tracked, "h", "c")

    def version(side: str, start: Column, end: Column, change: str) -> Column:
        return F.struct(*[F.col(f"{side}.{x}").alias(x) for x in DIM_CUSTOMER_COLUMNS],
                        start.alias("valid_from"), end.alias("valid_to"), F.lit(change).alias(CHANGE))

    versions = F.array(
        F.when(has_h & (~has_c | changed), version("h", F.col("h.valid_from"), ts, "changed")),
        F.when(has_c & (~has_h | changed), version("c", ts, F.lit(None).cast("timestamp"), "added")))
    return joined.select(F.inline(F.filter(versions, lambda v: v.isNotNull())))


def extend_snapshot(history: DataFrame | None, current: DataFrame, run_ts: dt.datetime,
                    key: str = "customer_id", tracked: Sequence[str] = TRACKED,
                    check: bool = True) -> DataFrame:
    """The whole history after one run, see :func:`snapshot_changes`.

    Versions that stay open keep their old untracked columns, and closed versions
    never change.
    """
    if history is None:
        history = current.limit(0).select(*DIM_CUSTOMER_COLUMNS).withColumns(
            {c: F.lit(None).cast("timestamp") for c in ("valid_from", "valid_to")})
    changes = snapshot_changes(history, current, run_ts, key, tracked, check)
    return with_changes(history, changes, [key, "valid_from"]).select(*SNAPSHOT_COLUMNS)


def _reject_duplicates(cur: DataFrame, key: str) -> None:
    dup = cur.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise SnapshotError(f"duplicate {key} in snapshot input: {dup[0][key]}")


# ---------------------------------------------------------------- run states

def run_states(bronze: DataFrame, spec: SilverSpec, schedule: RunSchedule,
               today: dt.date = TODAY, payload: Sequence[str] | None = None) -> DataFrame:
    """Validity of each silver row in run indices: ``keys, from_step, next_step, state``.

    ``from_step`` is the first run holding the state and ``next_step`` the first
    run that no longer does (NULL: still held after the last run).
    """
    rows = (cleaned_rows(not_late(bronze), spec, today)
            .withColumn("_run", schedule.first_run(spec.source))
            .where(F.col("_run") < schedule.runs))
    payload = list(payload or [c for c in spec.columns if c not in spec.keys] + [TS])
    pref = spec.preference() if spec.preference else (
        [-F.unix_micros(F.col(TS))] + spec.tie_break())
    states = state_by_step(rows, spec.keys, "_run", payload, pref)
    return step_intervals(states, spec.keys, "_run")


def run_calendar(spark: SparkSession, schedule: RunSchedule) -> DataFrame:
    return spark.range(schedule.runs).select(F.col("id").cast("int").alias("run"))


def counts_from_intervals(spark: SparkSession, intervals: DataFrame, schedule: RunSchedule,
                          group: list[str] = ()) -> DataFrame:
    """Keys present per run (and group) from ``from_step``/``next_step`` intervals."""
    deltas = intervals.select(*group, F.explode(F.array(
        F.struct(F.col("from_step").alias("run"), F.lit(1).alias("d")),
        F.struct(F.col("next_step").alias("run"), F.lit(-1).alias("d")))).alias("e")
    ).select(*group, "e.*").where(F.col("run").isNotNull() & (F.col("run") < schedule.runs))
    per = deltas.groupBy(*group, "run").agg(F.sum("d").alias("d"))
    if group:
        grid = (per.select(*group).distinct()
                .withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(schedule.runs - 1)))))
        p = per.select(*[F.col(g).alias(f"_g_{g}") for g in group],
                       F.col("run").alias("_g_run"), "d")
        cond = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group] + [
            F.col("run") == F.col("_g_run")]
        dense = grid.join(p, reduce(lambda a, b: a & b, cond), "left").select(
            *group, "run", F.coalesce(F.col("d"), F.lit(0)).alias("d"))
    else:
        cal = run_calendar(spark, schedule)
        dense = cal.join(per, "run", "left").select("run", F.coalesce("d", F.lit(0)).alias("d"))
    w = Window.partitionBy(*group).orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(*group, "run", F.sum("d").over(w).cast("long").alias("rows"))


def located(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Cut customer intervals where the country of their ``cst_key`` changes.

    ``customers`` has ``cst_id, from_step, next_step, state`` and ``locations``
    the same with ``cid``. Every piece has the customer's state columns, its own
    ``from_step`` and ``next_step``, and ``customer_country``, which is NULL
    where no location is valid.
    """
    c = customers.select("cst_id", F.col("from_step").alias("_a"), F.col("next_step").alias("_b"),
                         "state.*")
    at = locations.select(F.col("cid").alias("_lk"), F.col("from_step").alias("_lc"),
                          F.col("next_step").alias("_le"), F.col("state.cntry").alias("_country"))
    overlap = ((c["cst_key"] == at["_lk"]) & (c["_b"].isNull() | (at["_lc"] < c["_b"]))
               & (at["_le"].isNull() | (at["_le"] > c["_a"])))
    covered = (c.join(at, overlap, "left")
               .withColumn("_p", F.greatest("_a", "_lc")).withColumn("_q", F.least("_b", "_le")))
    w = Window.partitionBy("cst_id", "_a").orderBy("_p")
    covered = (covered.withColumn("_before", F.coalesce(F.lag("_q").over(w), F.col("_a")))
               .withColumn("_last", F.lead("_p").over(w).isNull()))

    def piece(start: str, end: str, country: Column) -> Column:
        return F.struct(F.col(start).alias("from_step"), F.col(end).alias("next_step"),
                        country.alias("customer_country"))

    none = F.lit(None).cast("string")
    open_end = F.col("_b").isNull() | (F.col("_q") < F.col("_b"))
    pieces = F.array(
        piece("_p", "_q", F.col("_country")),
        F.when(F.col("_before") < F.col("_p"), piece("_before", "_p", none)),
        F.when(F.col("_last") & F.col("_q").isNotNull() & open_end, piece("_q", "_b", none)))
    return (covered.withColumn("_piece", F.explode(F.filter(pieces, lambda x: x.isNotNull())))
            .select(*[x for x in c.columns if x not in ("_a", "_b")], "_piece.*"))


def merged_versions(pieces: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join neighbouring pieces of a customer whose tracked values are equal.

    Returns ``cst_id``, the ``columns`` of each version's first piece, and its
    ``from_step`` and ``next_step``.
    """
    w = Window.partitionBy("cst_id").orderBy("from_step")
    end = F.lag("next_step").over(w)
    change = end.isNull() | (end != F.col("from_step"))
    for c in _TRACKED_SOURCES:
        change = change | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    islands = pieces.withColumn("_island", F.sum(change.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per = islands.groupBy("cst_id", "_island").agg(
        F.min_by(F.struct(*columns), "from_step").alias("_first"),
        F.min("from_step").alias("_from"), F.max_by("next_step", "from_step").alias("next_step"))
    return per.select("cst_id", "_first.*", F.col("_from").alias("from_step"), "next_step")


def rank_at_run(spark: SparkSession, versions: DataFrame, customers: DataFrame,
                schedule: RunSchedule) -> DataFrame:
    """Add ``customer_key``: a version's place by id among the customers of its first run.

    Customers are counted in blocks of neighbouring ids. Blocks before a
    version's own count with their total in that run; inside the block, the
    intervals of smaller ids that cover the run are counted one by one.
    """
    ids = F.coalesce("cst_id", F.lit(-1))  # a NULL id comes first
    block = F.floor(ids / ID_BLOCK).alias("_block")
    held = customers.select(block, ids.alias("id"), "from_step", "next_step")
    totals = counts_from_intervals(spark, held, schedule, group=["_block"]).select(
        "run", F.floor(F.col("_block") / ID_BLOCK).alias("_top"), "_block",
        F.col("rows").alias("_bn"))
    ahead = bucket_offsets(totals, ["run"], ["_top", "_block"]).select(
        F.col("run").alias("from_step"), "_block", "_off")
    members = held.groupBy("_block").agg(
        F.collect_list(F.struct("id", "from_step", "next_step")).alias("_members"))
    smaller = F.size(F.filter("_members", lambda m: (
        (m["id"] < F.col("cst_id")) & (m["from_step"] <= F.col("from_step"))
        & (m["next_step"].isNull() | (F.col("from_step") < m["next_step"])))))
    return (versions.withColumn("_block", F.floor(F.col("cst_id") / ID_BLOCK))
            .join(ahead, ["_block", "from_step"]).join(members, "_block")
            .withColumn("customer_key", (F.col("_off") + smaller + 1).cast("long"))
            .drop("_block", "_off", "_members"))


def source_states(spark: SparkSession, source_dir: str, name: str,
                  schedule: RunSchedule = DEFAULT_SCHEDULE, today: dt.date = TODAY) -> DataFrame:
    """:func:`run_states` of the silver table ``name`` over the raw change tables."""
    return run_states(read_bronze(spark, source_dir, SPECS[name].source), SPECS[name], schedule, today)


def backfill_snapshot(spark: SparkSession, source_dir: str,
                      schedule: RunSchedule = DEFAULT_SCHEDULE, today: dt.date = TODAY,
                      customers: DataFrame | None = None) -> DataFrame:
    """The customer history every run of ``schedule`` would have stored.

    The states of ``silver_customer_info`` are read three times. A job that stores
    tables anyway can store them first and pass them as ``customers``.
    """
    def states(name: str) -> DataFrame:
        return source_states(spark, source_dir, name, schedule, today)

    customers = states("silver_customer_info") if customers is None else customers
    pieces = located(customers.where(F.col("cst_id").isNotNull()), states("silver_erp_loc_a101"))
    versions = merged_versions(pieces, ["cst_key", "cst_firstname", "cst_lastname",
                                        "cst_marital_status", "cst_gender", "cst_create_date",
                                        "customer_country"])
    born = states("silver_erp_cust_az12").select(
        F.col("cst_id").alias("_bk"), F.col("from_step").alias("_bf"),
        F.col("next_step").alias("_bt"), F.col("state.birth_date").alias("customer_birth_date"))
    v = rank_at_run(spark, versions, customers, schedule)
    valid = ((v["cst_key"] == born["_bk"]) & (born["_bf"] <= v["from_step"])
             & (born["_bt"].isNull() | (v["from_step"] < born["_bt"])))
    return v.join(born, valid, "left").select(
        "customer_key", F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("customer_firstname"),
        F.col("cst_lastname").alias("customer_lastname"),
        full_name("cst_firstname", "cst_lastname").alias("customer_fullname"),
        F.col("cst_marital_status").alias("customer_marital_status"),
        F.col("cst_gender").alias("customer_gender"), "customer_country", "customer_birth_date",
        F.col("cst_create_date").alias("customer_created_on"),
        schedule.run_ts("from_step").alias("valid_from"),
        schedule.run_ts("next_step").alias("valid_to"))


def dim_customers_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of the customer dimension after the daily runs."""
    return backfill_snapshot(spark, source_dir)


# ---------------------------------------------------------------- history reports

AS_OF = dt.datetime(2024, 2, 15, 12, 0, tzinfo=dt.timezone.utc)


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """Versions valid at ``instant``: ``valid_from <= instant < valid_to``."""
    t = F.lit(instant)
    return history.where((F.col("valid_from") <= t)
                         & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def customers_as_of(spark: SparkSession, source_dir: str, instant: dt.datetime = AS_OF
                    ) -> DataFrame:
    """The customer dimension as it stood at ``instant``."""
    return as_of(dim_customers_snapshot(spark, source_dir), instant)


def customer_country_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recorded change of a customer's country."""
    h = dim_customers_snapshot(spark, source_dir)
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    prev = h.withColumn("from_country", F.lag("customer_country").over(w)).withColumn(
        "_has_prev", F.lag("valid_from").over(w).isNotNull())
    return (prev.where(F.col("_has_prev")
                       & ~F.col("from_country").eqNullSafe(F.col("customer_country")))
            .select("customer_id", "from_country",
                    F.col("customer_country").alias("to_country"),
                    F.col("valid_from").alias("changed_at")))


def snapshot_run_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions opened and closed by each snapshot run."""
    h = dim_customers_snapshot(spark, source_dir)
    events = h.select(F.explode(F.array(
        F.struct(F.col("valid_from").alias("run_ts"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(F.col("valid_to").alias("run_ts"), F.lit(0).alias("o"), F.lit(1).alias("c")),
    )).alias("e")).select("e.*").where(F.col("run_ts").isNotNull())
    return events.groupBy("run_ts").agg(F.sum("o").cast("long").alias("opened"),
                                        F.sum("c").cast("long").alias("closed"))


def snapshot_latest_versions(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The most recently opened customer versions."""
    h = dim_customers_snapshot(spark, source_dir)
    return (h.orderBy(F.col("valid_from").desc(), F.col("customer_id").asc()).limit(top)
            .select("customer_id", "customer_fullname", "customer_country", "valid_from",
                    "valid_to"))


def point_in_time_join(df: DataFrame, history: DataFrame, key: str, ts_col: str,
                       columns: Sequence[str], history_key: str = "customer_id") -> DataFrame:
    """Each row of ``df`` with the history version valid at its ``ts_col``.

    An equi-join on the key with the validity interval as a residual
    condition; a key has few versions, so each row meets only a handful.
    Rows with no valid version get NULLs.
    """
    h = history.select(F.col(history_key).alias("_hk"), F.col("valid_from").alias("_vf"),
                       F.col("valid_to").alias("_vt"), *columns)
    cond = ((df[key] == h["_hk"]) & (h["_vf"] <= df[ts_col])
            & (h["_vt"].isNull() | (df[ts_col] < h["_vt"])))
    return df.join(h, cond, "left").drop("_hk", "_vt")


def sales_at_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakeshore.plans.silver import silver_sales_info

    sales = silver_sales_info(spark, source_dir).select(
        "sales_order_id", "sales_prd_key", "sales_cst_id", TS, "sales_amount")
    joined = point_in_time_join(sales, dim_customers_snapshot(spark, source_dir),
                                "sales_cst_id", TS,
                                ["customer_country", "customer_marital_status",
                                 "customer_gender"])
    return joined.withColumnRenamed("_vf", "valid_from")


def sales_customer_at_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the customer version valid when the line was extracted."""
    return sales_at_extraction(spark, source_dir).select(
        "sales_order_id", "sales_prd_key", "sales_cst_id", TS, "customer_country",
        "customer_marital_status", "customer_gender", "valid_from")


def revenue_by_country_at_sale_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by the customer's country when each line was extracted and by current country."""
    from lakeshore.plans.gold import star_from_source

    lines = sales_at_extraction(spark, source_dir)
    current = star_from_source(spark, source_dir).dim_customers.select(
        F.col("customer_id").alias("_cid"), F.col("customer_country").alias("current_country"))
    return (lines.join(current, lines["sales_cst_id"] == current["_cid"], "left")
            .groupBy(F.col("customer_country").alias("country_then"), "current_country")
            .agg(F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")))


# ---------------------------------------------------------------- change time

def _time_intervals(bronze: DataFrame, spec: SilverSpec, payload: Sequence[str],
                    today: dt.date) -> DataFrame:
    rows = cleaned_rows(bronze, spec, today)
    pref = spec.preference() if spec.preference else (
        [-F.unix_micros(F.col(TS))] + spec.tie_break())
    states = state_by_step(rows.withColumn("_step", F.col(TS)), spec.keys, "_step", payload, pref)
    return step_intervals(states, spec.keys, "_step")


def customer_history_by_change_time(spark: SparkSession, source_dir: str,
                                    today: dt.date = TODAY) -> DataFrame:
    """Customer history in change time: versions start at the extraction instant
    of the change that produced them, late rows included.

    Customer and location states are validity intervals in time, cut and merged
    like those of :func:`backfill_snapshot`.
    """
    cust = _time_intervals(read_bronze(spark, source_dir, "customer_info"),
                           SPECS["silver_customer_info"],
                           ["cst_key", "cst_marital_status", "cst_gender", "cst_create_date",
                            "_raw_id", TS], today).where(F.col("cst_id").isNotNull())
    loc = _time_intervals(read_bronze(spark, source_dir, "erp_loc_a101"),
                          SPECS["silver_erp_loc_a101"], ["cntry", "_raw_id", TS], today)
    return merged_versions(located(cust, loc), _TRACKED_SOURCES).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_marital_status").alias("customer_marital_status"),
        F.col("cst_gender").alias("customer_gender"), "customer_country",
        F.col("from_step").alias("valid_from"), F.col("next_step").alias("valid_to"))
