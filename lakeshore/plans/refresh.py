"""The daily refresh: land, silver, gold, snapshot, checks.

:func:`refresh` runs one scheduled run inside one Spark application, in fixed
order; a failed step stops the later ones, and data checks run after the
tables are written. Every table lives in a :class:`Warehouse` under its
layer's database. A rerun of the same run finds no new syncs and changes
nothing.

Silver loads are incremental: they never reread bronze, and they write only the
rows that a batch changes (:mod:`lakeshore.sources.keyed`). A row is loaded only if
it is stamped after the high-water mark of its sync, so every loaded row is
later than everything loaded before it. Hence a key touched by a batch is
settled by the batch alone: for recency-ranked tables the batch's latest row
(or its delete) wins; for customers, a delete in the batch restarts the key
from the batch's rows after it, otherwise the stored row competes with the
batch's best row. Product end dates are then recomputed for the raw product
keys that the batch touches. The customer history is stored in the same way.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.changes import FLOOR_TS, OP, SYNC, TS, latest_per_key, not_late
from lakeshore.operators.quality import DataQualityError, raise_on_failures, run_checks
from lakeshore.plans.gold import Star, fact_orders
from lakeshore.plans.history import SNAPSHOT_COLUMNS, extend_snapshot, snapshot_changes
from lakeshore.plans.quality import SUITE
from lakeshore.plans.schedule import DEFAULT_SCHEDULE, TODAY, RunSchedule
from lakeshore.plans.silver import (OUTPUT_COLUMNS, SPECS, SilverSpec, build_silver,
                                    cleaned_rows, with_end_dates)
from lakeshore.schemas import (BRONZE_TABLES, LIVE_REVENUE_TABLE, SILVER_OF, SNAPSHOT_TABLE,
                               SOURCE_SYSTEM)
from lakeshore.session import prepare
from lakeshore.sources.bronze import read_bronze
from lakeshore.sources.keyed import CHANGE, KeyedTable, complete_versions, key_match, with_changes
from lakeshore.sources.landing import land_changes, read_landed, register_bronze
from lakeshore.sources.tables import (drop_registered, ensure_database, is_registered, qualify_path,
                                      register_external, register_view, remove_version, stage,
                                      subfolders, table_location, write_version)

STEPS = ("land", "silver", "gold", "snapshot", "checks")
GOLD = ("dim_customers", "dim_products", "fact_orders")
#: Tables that loads change row by row, with their keys. The others are replaced as a whole.
KEYS = {name: tuple(spec.keys) for name, spec in SPECS.items()} | {
    SNAPSHOT_TABLE: ("customer_id", "valid_from"),
    LIVE_REVENUE_TABLE: ("sales_order_date", "customer_country")}
#: Tables that grow with the orders, and so are stored in buckets of their keys.
LARGE = ("silver_sales_info",)
#: Loads after which the changes are folded into a new full copy.
FOLD_AFTER = 30


def _utc(ts: dt.datetime | None) -> dt.datetime | None:
    """Collected timestamps are naive local times; compare them as UTC instants."""
    if ts is None:
        return None
    return ts.astimezone(dt.timezone.utc)


def together(work: Callable, items: Iterable) -> list:
    """Run ``work`` on all items at once; Spark shares the cluster among their jobs."""
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        return list(pool.map(work, items))


@dataclass
class Warehouse:
    """Folders and catalog entries of one warehouse root.

    ``root/bronze/<table>`` holds landed changes; every silver, gold and
    history table version is a new folder
    ``root/<layer>/<table>/v<write time>-r<run>-<id>``
    and the catalog entry is moved to it once written. Loads of a keyed table
    add their changes to its newest version. ``_load_state`` keeps, per silver
    table, the high-water mark and last loaded sync.
    """

    spark: SparkSession
    root: str
    schedule: RunSchedule = DEFAULT_SCHEDULE
    prefix: str = ""
    layers: dict[str, str] = field(default_factory=dict)
    keyed: dict[str, KeyedTable] = field(default_factory=dict, repr=False)
    frames: dict[KeyedTable, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        prepare(self.spark)
        self.root = self.root.rstrip("/")
        for layer in ("bronze", "silver", "gold"):
            self.layers.setdefault(layer, f"{self.prefix}{layer}")
        for layer, db in self.layers.items():
            ensure_database(self.spark, db, f"{self.root}/{layer}")
        self.attach()

    def attach(self) -> None:
        """Point the catalog at this root's newest committed table versions.

        The session catalog lives in memory, so a new application (or another
        warehouse in the same session) registers what the folders hold: for
        each table the newest version folder with a ``_SUCCESS`` marker, and
        every landed bronze folder. Entries that another warehouse registered
        are removed from the catalog (their files are left alone); tables that
        no warehouse registered stay as they are.
        """
        mine = qualify_path(self.spark, self.root) + "/"
        for db in self.layers.values():
            for t in self.spark.catalog.listTables(db):
                name = f"`{db}`.`{t.name}`"
                if is_registered(self.spark, name) and \
                        not (table_location(self.spark, name) or "").startswith(mine):
                    drop_registered(self.spark, name)
        for table in subfolders(self.spark, f"{self.root}/bronze"):
            if table in BRONZE_TABLES:
                register_bronze(self.spark, table, self.bronze_path(table),
                                self.layers["bronze"], f"{self.root}/bronze")
        for layer in ("silver", "gold"):
            for table in subfolders(self.spark, f"{self.root}/{layer}"):
                folder = f"{self.root}/{layer}/{table}"
                if table in KEYS:
                    stored = KeyedTable.newest(self.spark, folder, KEYS[table])
                    if stored:
                        self._show(layer, table, stored)
                elif versions := complete_versions(self.spark, folder):
                    register_external(self.spark, self.qualified(layer, table), versions[-1])

    def _show(self, layer: str, table: str, version: KeyedTable) -> None:
        """Let readers see this version of a keyed table."""
        if version != self.keyed.get(table):
            register_view(self.spark, self.qualified(layer, table), version.sql())
            self.keyed[table] = version

    def bronze_path(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.layers[layer]}`.`{table}`"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.layers[layer]}.{table}")

    def read(self, layer: str, table: str) -> DataFrame:
        version = self.keyed.get(table)
        if version is None:
            return self.spark.table(self.qualified(layer, table))
        if version not in self.frames:  # a version never changes, so it is planned once
            self.frames = {v: df for v, df in self.frames.items() if v in self.keyed.values()}
            self.frames[version] = version.read()
        return self.frames[version]

    def bronze(self, table: str) -> DataFrame:
        return read_landed(self.spark, self.qualified("bronze", table), table)

    def publish(self, layer: str, table: str, df: DataFrame, run: int) -> DataFrame:
        """Write a new version of a table and point the catalog at it."""
        stamp = time.time_ns() // 1000
        path = f"{self.root}/{layer}/{table}/v{stamp:017d}-r{run:05d}-{uuid.uuid4().hex[:8]}"
        if table in KEYS:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions")) if table in LARGE else 0
            self._show(layer, table, KeyedTable.create(df, path, KEYS[table], buckets))
        else:
            write_version(df, path)
            register_external(self.spark, self.qualified(layer, table), path)
        return self.read(layer, table)

    def change(self, layer: str, table: str, changes: DataFrame, load: int) -> KeyedTable:
        """Write what a load changes in a keyed table, and let readers see it.

        A repeated load replaces its own rows; one older than the newest is refused.
        """
        if any(load < newer for newer in self.keyed[table].loads):
            raise ValueError(f"{table} was changed by a later load than {load}")
        version = self.keyed[table].before(load).write(changes, load)
        self.frames.pop(version, None)  # a repeated load has other files
        self._show(layer, table, version)
        return version

    def retire(self, keep: int = 2, tables: Iterable[str] | None = None) -> None:
        """Remove old versions of silver and gold tables, but for each table's newest ``keep``.

        Only versions that this application wrote are removed, so those that an
        earlier one left stay until someone removes them by hand.
        """
        for layer in ("silver", "gold"):
            for table in subfolders(self.spark, f"{self.root}/{layer}") if tables is None else tables:
                versions = complete_versions(self.spark, f"{self.root}/{layer}/{table}")
                for old in versions[:max(0, len(versions) - keep)]:
                    if remove_version(self.spark, old) and table in KEYS:
                        KeyedTable(self.spark, old, KEYS[table]).forget()

    def fold(self, layer: str, table: str, run: int) -> None:
        """Write a new full copy of a keyed table once many loads have changed it."""
        if len(self.keyed[table].loads) >= FOLD_AFTER:
            self.publish(layer, table, self.read(layer, table), run)

    # load state: one row per silver table
    def state(self) -> dict[str, tuple[dt.datetime, int]]:
        if not self.exists("silver", "_load_state"):
            return {}
        rows = self.read("silver", "_load_state").collect()
        return {r.table_name: (_utc(r.high_water_mark), r.last_sync) for r in rows}

    # what gold and the history were built from: one row per step
    def silver_versions(self) -> str:
        """The silver table versions as published now."""
        return " ".join(self.keyed[n].version() for n in SPECS if n in self.keyed)

    def built_from(self) -> dict[str, str]:
        if not self.exists("gold", "_built_from"):
            return {}
        return {r.step: r.silver_versions for r in self.read("gold", "_built_from").collect()}

    def mark_built(self, step: str, run: int) -> None:
        rows = sorted((self.built_from() | {step: self.silver_versions()}).items())
        self.publish("gold", "_built_from", self.spark.createDataFrame(
            rows, "step string, silver_versions string"), run)

    def save_state(self, state: dict[str, tuple[dt.datetime, int]], run: int) -> None:
        rows = [(t, hwm, sync) for t, (hwm, sync) in sorted(state.items())]
        df = self.spark.createDataFrame(
            rows, "table_name string, high_water_mark timestamp, last_sync bigint")
        self.publish("silver", "_load_state", df, run)


# ---------------------------------------------------------------- land

def land_run(wh: Warehouse, source_dir: str, run: int, tables: Sequence[str] = BRONZE_TABLES
             ) -> dict[str, int]:
    """Land every sync up to run ``run`` that silver hasn't loaded; returns rows landed per table.

    Runs that were missed, or failed after landing, are caught up with: landing
    a sync again replaces its partitions.
    """
    state = wh.state()

    def land(table: str) -> int:
        hi = wh.schedule.last_sync(SOURCE_SYSTEM[table], run)
        lo = state.get(SILVER_OF[table], (None, None))[1]
        if lo is not None and lo >= hi:
            return 0
        batch = read_bronze(wh.spark, source_dir, table).where(F.col(SYNC) <= hi)
        if lo is not None:
            batch = batch.where(F.col(SYNC) > lo)
        landed = Observation()
        land_changes(batch.observe(landed, F.count(F.lit(1)).alias("rows")), wh.bronze_path(table))
        register_bronze(wh.spark, table, wh.bronze_path(table), wh.layers["bronze"],
                        f"{wh.root}/bronze")
        return landed.get["rows"]

    return dict(zip(tables, together(land, tables)))


# ---------------------------------------------------------------- silver

def eligible_new_rows(bronze: DataFrame, hwm: dt.datetime, last_sync: int | None,
                      upto_sync: int) -> tuple[DataFrame, Column]:
    """New syncs' rows that are not late, and the new high-water mark.

    The mark of each new sync is the greatest extraction time of everything
    before it: the stored mark, raised by earlier new syncs.
    """
    new = bronze.where(F.col(SYNC) <= upto_sync)
    if last_sync is not None:
        new = new.where(F.col(SYNC) > last_sync)
    per_sync = new.groupBy(SYNC).agg(F.max(TS).alias("_m"))
    before = Window.orderBy(SYNC).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_sync.select(SYNC, F.greatest(F.lit(hwm), F.coalesce(
        F.max("_m").over(before), F.lit(hwm))).alias("_mark"))
    rows = (new.join(F.broadcast(marks), SYNC).where(F.col(TS) > F.col("_mark"))
            .drop("_mark"))
    return rows, new


def _pref_struct(spec: SilverSpec, payload: Sequence[str]) -> Column:
    pref = spec.preference()
    return F.struct(*[c.alias(f"_p{i}") for i, c in enumerate(pref)],
                    *[F.col(c).alias(c) for c in payload])


def _payload(spec: SilverSpec) -> list[str]:
    """Stored columns that a change row settles, besides the key."""
    extra = ["_raw_key"] if spec.name == "silver_product_info" else []
    return [c for c in spec.columns if c not in spec.keys] + [TS] + extra


def batch_outcome(rows: DataFrame, spec: SilverSpec) -> DataFrame:
    """What a batch of eligible cleaned rows says about each key it touches.

    ``_settled`` tells whether the stored row is out of the running, and ``_best``
    is the batch's own candidate, NULL if it has none.
    """
    keys, payload = spec.keys, _payload(spec)
    if spec.preference is None:
        rank = F.struct((-F.unix_micros(F.col(TS))).alias("_t"),
                        F.when(F.col(OP) == "D", 0).otherwise(1).alias("_d"),
                        *[c.alias(f"_tb{i}") for i, c in enumerate(spec.tie_break())],
                        *[F.col(c).alias(c) for c in payload])
        latest = rows.groupBy(*keys).agg(F.min(rank).alias("_b"))
        return latest.select(*keys, F.lit(True).alias("_settled"), F.when(
            F.col("_b._d") == 1, F.struct(*[F.col(f"_b.{c}").alias(c) for c in payload])).alias("_best"))
    last_d = F.max(F.when(F.col(OP) == "D", F.col(TS))).over(Window.partitionBy(*keys))
    live = (F.col(OP) != "D") & (F.col("_last_d").isNull() | (F.col(TS) > F.col("_last_d")))
    return rows.withColumn("_last_d", last_d).groupBy(*keys).agg(
        F.max(F.col("_last_d").isNotNull()).alias("_settled"),
        F.min(F.when(live, _pref_struct(spec, payload))).alias("_best"))


def batch_changes(old: DataFrame, outcome: DataFrame, spec: SilverSpec, stamp: Column) -> DataFrame:
    """The rows that a batch adds to, changes in or removes from the silver table ``old``.

    ``outcome`` comes from :func:`batch_outcome`. The table is only filtered by the
    batch's keys, so where these are few, it is read but not shuffled.
    """
    keys, payload = spec.keys, _payload(spec)
    ranked = _pref_struct(spec, payload) if spec.preference else F.struct(*payload)
    # Stored rows are older than every batch row, so their raw-id tie-break never decides.
    stored = (old.alias("t").join(outcome.select(*keys).alias("b"), F.expr(key_match("t", "b", keys)), "left_semi")
              .withColumn("_raw_id", F.lit(None).cast("string")).select(*keys, ranked.alias("_old")))
    met = outcome.alias("b").join(stored.alias("s"), F.expr(key_match("b", "s", keys)), "left")
    new = F.when(F.col("_settled"), F.col("_best")).otherwise(F.least("_old", "_best"))
    met = met.select(*[F.col(f"b.{k}") for k in keys], "_old", new.alias("_new"))
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(same, "stamped").otherwise("changed"))
    changes = met.where(F.col("_old").isNotNull() | F.col("_new").isNotNull()).select(
        *keys, *[F.coalesce("_new", "_old")[c].alias(c) for c in payload], stamp.alias("dwh_create_date"),
        change.alias(CHANGE))
    if spec.name == "silver_product_info":
        changes = _with_moved_ends(old, changes)
    return changes.select(*old.columns, CHANGE)


def _with_moved_ends(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Changed product versions with end dates, and the neighbours whose end dates they move."""
    ids, raw = F.expr(key_match("t", "c", ["prd_id"])), F.expr(key_match("t", "c", ["_raw_key"]))
    before = old.alias("t").join(changes.alias("c"), ids, "left_semi").select("_raw_key")
    touched = changes.select("_raw_key").union(before).distinct()
    neighbours = (old.alias("t").join(touched.alias("c"), raw, "left_semi").alias("t")
                  .join(changes.alias("c"), ids, "left_anti")
                  .withColumnRenamed("prd_end_date", "_end").withColumn(CHANGE, F.lit(None).cast("string")))
    present = changes.where(F.col(CHANGE) != "removed").withColumn("_end", F.lit(None).cast("date"))
    ended = with_end_dates(neighbours.unionByName(present))
    moved = ended.where(F.col(CHANGE).isNotNull() | ~F.col("_end").eqNullSafe(F.col("prd_end_date")))
    gone = changes.where(F.col(CHANGE) == "removed").withColumn("prd_end_date", F.lit(None).cast("date"))
    return moved.withColumn(CHANGE, F.coalesce(CHANGE, F.lit("changed"))).drop("_end").unionByName(gone)


def no_rows(rows: DataFrame, spec: SilverSpec) -> DataFrame:
    """An empty silver table, with the types that cleaned ``rows`` give it."""
    table = rows.limit(0).select(*spec.keys, *_payload(spec), F.col(TS).alias("dwh_create_date"))
    return table.withColumn("prd_end_date", F.lit(None).cast("date")) if spec.name == "silver_product_info" else table


def merge_batch(old: DataFrame | None, rows: DataFrame, spec: SilverSpec, stamp: Column
                ) -> DataFrame:
    """The whole silver table after upserting one batch of eligible cleaned rows into ``old``."""
    old = no_rows(rows, spec) if old is None else old
    return with_changes(old, batch_changes(old, batch_outcome(rows, spec), spec, stamp), spec.keys)


def load_silver(wh: Warehouse, name: str, run: int, state: dict,
                full_refresh: bool = False, today: dt.date = TODAY) -> bool:
    """Load one silver table for ``run``; returns whether it had new rows to load."""
    spec = SPECS[name]
    upto = wh.schedule.last_sync(SOURCE_SYSTEM[spec.source], run)
    hwm, last_sync = state.get(name, (FLOOR_TS, None))
    first = full_refresh or name not in wh.keyed or name not in state
    if not first and last_sync is not None and last_sync >= upto:
        return False
    bronze = wh.bronze(spec.source)
    if first:
        seen = bronze.where(F.col(SYNC) <= upto)
        table = build_silver(seen, spec, wh.schedule, today, include_late=full_refresh)
        if spec.name == "silver_product_info":
            table = _with_raw_keys(seen if full_refresh else not_late(seen), table, spec, today)
        agg = seen.agg(F.max(TS).alias("h"), F.max(SYNC).alias("s")).first()
        state[name] = (_utc(agg["h"]) or FLOOR_TS, agg["s"])
        wh.publish("silver", name, table, run)
        return True
    rows, new = eligible_new_rows(bronze, hwm, last_sync, upto)
    agg = new.agg(F.max(TS).alias("h"), F.max(SYNC).alias("s")).first()
    if agg["s"] is None:
        return False
    # Written first, so that its size is known when it meets the table.
    outcome = stage(wh.spark, batch_outcome(cleaned_rows(rows, spec, today), spec), f"batch-{name}")
    stored = wh.keyed[name].before(upto)
    before = stored.matching(outcome) if stored.buckets else stored.read()
    wh.change("silver", name, batch_changes(before, outcome, spec, F.lit(wh.schedule.run_ts_value(run))), upto)
    wh.fold("silver", name, run)
    state[name] = (max(hwm, _utc(agg["h"])) if agg["h"] else hwm, agg["s"])
    return True


def _with_raw_keys(seen: DataFrame, table: DataFrame, spec: SilverSpec, today: dt.date
                   ) -> DataFrame:
    """Attach each product row's raw key (kept in storage for end-date upkeep)."""
    raw = latest_per_key(cleaned_rows(seen, spec, today), spec.keys, ["_raw_key"])
    return table.join(raw, spec.keys, "left").select(*OUTPUT_COLUMNS[spec.name], "_raw_key")


def silver_table(wh: Warehouse, name: str) -> DataFrame:
    """A silver table as published, without storage helper columns."""
    return wh.read("silver", name).select(*OUTPUT_COLUMNS[name])


def silver_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return dict(zip(SPECS, together(lambda name: silver_table(wh, name), SPECS)))


# ---------------------------------------------------------------- gold, history, checks

def rebuild_gold(wh: Warehouse, run: int) -> dict[str, DataFrame]:
    """Replace both dimensions, then the fact with their new surrogate keys."""
    star = warehouse_star(wh, built=False)
    dims = together(lambda name: wh.publish("gold", name, getattr(star, name), run), GOLD[:2])
    fact = fact_orders(star.silver["silver_sales_info"], *dims)
    return dict(zip(GOLD, [*dims, wh.publish("gold", "fact_orders", fact, run)]))


def extend_history(wh: Warehouse, run: int) -> DataFrame:
    """Close and open the customer versions that changed since the last run."""
    current, at = wh.read("gold", "dim_customers"), wh.schedule.run_ts_value(run)
    if SNAPSHOT_TABLE not in wh.keyed:
        return wh.publish("gold", SNAPSHOT_TABLE, extend_snapshot(None, current, at).select(*SNAPSHOT_COLUMNS), run)
    history = wh.keyed[SNAPSHOT_TABLE].before(run).read()
    wh.change("gold", SNAPSHOT_TABLE, snapshot_changes(history, current, at), run)
    wh.fold("gold", SNAPSHOT_TABLE, run)
    return wh.read("gold", SNAPSHOT_TABLE)


def check_tables(wh: Warehouse, run: int, fail: bool = True) -> DataFrame:
    tables = silver_tables(wh)
    tables.update({g: wh.read("gold", g) for g in GOLD})
    report = wh.publish("gold", "_check_report", run_checks(tables, SUITE), run)
    if fail:
        raise_on_failures(report)
    return report


@dataclass
class RunResult:
    run: int
    run_ts: dt.datetime
    changed: dict[str, bool]
    check_error: str | None = None


def refresh(spark: SparkSession, root: str, source_dir: str, run: int,
            schedule: RunSchedule = DEFAULT_SCHEDULE, steps: Sequence[str] = STEPS,
            full_refresh: bool = False, fail_on_checks: bool = True, prefix: str = "") -> RunResult:
    """Run the daily refresh ``run`` against the warehouse at ``root``, see :func:`run_steps`."""
    return run_steps(Warehouse(spark, root, schedule, prefix), source_dir, run, steps, full_refresh,
                     fail_on_checks)


def run_steps(wh: Warehouse, source_dir: str, run: int, steps: Sequence[str] = STEPS,
              full_refresh: bool = False, fail_on_checks: bool = True) -> RunResult:
    """Run the daily refresh ``run`` in an open warehouse.

    ``steps`` selects layers (in the fixed order of :data:`STEPS`). An
    exception in a step stops the later ones; a failed data check raises
    :class:`DataQualityError` after every table is written. A run may follow
    missed or failed ones: it loads all that is outstanding, and rebuilds gold
    and the history whenever their silver tables have new versions. With
    ``full_refresh`` silver is rebuilt from all landed rows in one load, which
    also recovers rows that came late.
    """
    result = RunResult(run, wh.schedule.run_ts_value(run), {})
    for step in STEPS:
        if step not in steps:
            continue
        if step == "land":
            land_run(wh, source_dir, run)
        elif step == "silver":
            state = wh.state()
            loaded = together(lambda name: load_silver(wh, name, run, state, full_refresh), SPECS)
            result.changed = dict(zip(SPECS, loaded))
            if any(loaded):
                wh.save_state(state, run)
        elif step == "gold":
            if wh.built_from().get("gold") != wh.silver_versions():
                rebuild_gold(wh, run)
                wh.mark_built("gold", run)
        elif step == "snapshot":
            if wh.built_from().get("snapshot") != wh.silver_versions():
                extend_history(wh, run)
                wh.mark_built("snapshot", run)
        elif step == "checks":
            try:
                check_tables(wh, run, fail=fail_on_checks)
            except DataQualityError as err:
                result.check_error = str(err)
                raise
    wh.retire()
    return result


def warehouse_star(wh: Warehouse, built: bool = True) -> Star:
    """The silver tables of a warehouse with its gold tables, or with gold yet to be ``built``."""
    return Star(silver_tables(wh), {g: wh.read("gold", g) for g in GOLD} if built else None)


def table_counts(wh: Warehouse) -> dict[str, int]:
    """Row counts of the silver, gold and history tables as stored now."""
    tables = [("silver", n) for n in SPECS] + [("gold", n) for n in (*GOLD, SNAPSHOT_TABLE)]
    return dict(zip([n for _, n in tables], together(lambda t: wh.read(*t).count(), tables)))
