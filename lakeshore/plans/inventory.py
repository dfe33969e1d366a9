"""Warehouse-level jobs: landing every change in bronze and listing the catalog."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.changes import SYNC, differences
from lakeshore.plans.gold import dim_customers, dim_products, fact_orders
from lakeshore.plans.history import backfill_snapshot, source_states
from lakeshore.plans.refresh import (Warehouse, land_run, load_silver, run_steps, table_counts,
                                     together)
from lakeshore.plans.silver import OUTPUT_COLUMNS, SPECS, build_silver
from lakeshore.schemas import BRONZE_SCHEMAS, BRONZE_TABLES, SILVER_OF, SNAPSHOT_TABLE
from lakeshore.session import fresh_dir
from lakeshore.sources.bronze import read_bronze
from lakeshore.sources.landing import (PARTITIONS, land_changes, landing_summary, register_bronze,
                                       replace_partitions)
from lakeshore.sources.merging import (create_merged, files_by_date, land_apart, merge_landed,
                                       table_files)
from lakeshore.sources.tables import ensure_database, list_tables, stage


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse in a fresh folder with its own layer databases."""
    return Warehouse(spark, fresh_dir(spark, purpose), prefix=f"ls{uuid.uuid4().hex[:8]}_")


def land_all(wh: Warehouse, source_dir: str) -> dict[str, str]:
    """Land every captured change of the six tables and register the folders."""
    names = {}
    for table in BRONZE_TABLES:
        land_changes(read_bronze(wh.spark, source_dir, table), wh.bronze_path(table))
        names[table] = register_bronze(wh.spark, table, wh.bronze_path(table),
                                       wh.layers["bronze"], f"{wh.root}/bronze")
    return names


def bronze_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all change rows in partitioned bronze folders; rows and operations per
    table and extraction date, read back from the registered tables."""
    wh = new_warehouse(spark, "bronze-landing")
    names = land_all(wh, source_dir)
    return _union([landing_summary(spark.table(q), t) for t, q in names.items()])


def bronze_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all deliveries, then merge their files by extraction date; files of each date before and after."""
    wh = new_warehouse(spark, "merged-bronze")
    ensure_database(spark, wh.layers["bronze"], f"{wh.root}/bronze")

    def merged(table: str) -> DataFrame:
        root, name = wh.bronze_path(table), wh.qualified("bronze", table)
        landed = land_apart(read_bronze(spark, source_dir, table), root)
        before = stage(spark, files_by_date(spark, landed), "landed-files")
        create_merged(spark, name, table, root)
        merge_landed(spark, name, table, landed, root)
        after = table_files(spark.table(name)).withColumnsRenamed({"files": "files_after", "bytes": "bytes_after"})
        return after.join(before.withColumnRenamed("files", "files_before"), "extracted_date").select(
            F.lit(table).alias("table_name"), "extracted_date", "rows", "files_before", "files_after", "bytes_after")

    return _union(together(merged, BRONZE_TABLES))


def publish_all(wh: Warehouse, source_dir: str) -> None:
    """Land bronze, then write silver, gold and the history as after the last run."""
    land_all(wh, source_dir)
    silver = {}
    for name, spec in SPECS.items():
        built = build_silver(wh.bronze(spec.source), spec).select(*OUTPUT_COLUMNS[name])
        silver[name] = wh.publish("silver", name, built, wh.schedule.runs - 1)
    run = wh.schedule.runs - 1
    dc = wh.publish("gold", "dim_customers", dim_customers(
        silver["silver_customer_info"], silver["silver_erp_loc_a101"],
        silver["silver_erp_cust_az12"]), run)
    dp = wh.publish("gold", "dim_products", dim_products(
        silver["silver_product_info"], silver["silver_erp_px_cat_g1v2"]), run)
    wh.publish("gold", "fact_orders", fact_orders(silver["silver_sales_info"], dc, dp), run)
    states = stage(wh.spark, source_states(wh.spark, source_dir, "silver_customer_info", wh.schedule),
                   "customer-states")
    wh.publish("gold", SNAPSHOT_TABLE, backfill_snapshot(wh.spark, source_dir, wh.schedule, customers=states), run)


def inventory(wh: Warehouse) -> DataFrame:
    """Tables of each layer database with their row counts."""
    parts = []
    for layer in ("bronze", "silver", "gold"):
        db = wh.layers[layer]
        for row in list_tables(wh.spark, db).collect():
            if row.tableName.startswith("_"):
                continue
            parts.append(wh.spark.table(f"`{db}`.`{row.tableName}`")
                         .agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(layer).alias("layer"),
                                 F.lit(row.tableName).alias("table_name"), "rows"))
    return _union(parts)


def catalog_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables of each layer with their row counts after the latest refresh."""
    wh = new_warehouse(spark, "catalog")
    publish_all(wh, source_dir)
    return inventory(wh)


def _silver_changes(wh: Warehouse, before: dict[str, DataFrame]) -> DataFrame:
    """Every silver row that differs from an earlier version of its table, audit stamps aside."""
    changes = []
    for name, spec in SPECS.items():
        old, new = (t.select(*OUTPUT_COLUMNS[name]) for t in (before[name], wh.read("silver", name)))
        key, *subkey = [F.col(k).cast("string") for k in spec.keys]
        changes.append(differences(old, new, spec.keys, ["dwh_create_date"]).select(
            F.lit(name).alias("table_name"), key.alias("row_key"),
            (subkey[0] if subkey else F.lit(None).cast("string")).alias("row_subkey"), "change"))
    return _union(changes)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver from all landed rows, then gold; every silver row that this changes.

    The tables as the daily loads leave them lack rows that came late; the
    rebuilt ones hold them. The stored customer history isn't touched.
    """
    wh = new_warehouse(spark, "full-refresh")
    run = wh.schedule.runs - 1
    run_steps(wh, source_dir, run, ["land", "silver"])
    before = {n: wh.read("silver", n) for n in SPECS}  # stays readable when replaced
    run_steps(wh, source_dir, run, ["silver", "gold"], full_refresh=True)
    return _silver_changes(wh, before)


def withdraw_syncs(wh: Warehouse, first: int, last: int, run: int) -> None:
    """Take faulty deliveries out of the landed folders and bring silver and gold to the state without them.

    Silver is built from the remaining rows, so a row that was late only because of
    withdrawn ones is loaded now. The stored customer history stays as it is. A
    repeated withdrawal finds nothing to take out and changes nothing.
    """
    def withdraw(table: str) -> bool:
        landed = wh.spark.table(wh.qualified("bronze", table))
        faulty = landed.where(F.col(SYNC).between(first, last))
        parts = stage(wh.spark, faulty.select(*PARTITIONS).distinct(), "withdrawn")
        if faulty.isEmpty():
            return False
        none = wh.spark.createDataFrame([], BRONZE_SCHEMAS[table])
        replace_partitions(wh.spark, wh.bronze_path(table), none, parts)
        register_bronze(wh.spark, table, wh.bronze_path(table), wh.layers["bronze"], f"{wh.root}/bronze")
        return True

    withdrawn = together(withdraw, BRONZE_TABLES)
    state, touched = wh.state(), [SILVER_OF[t] for t, had in zip(BRONZE_TABLES, withdrawn) if had]
    for name in touched:
        state.pop(name, None)
    together(lambda name: load_silver(wh, name, run, state), touched)
    if touched:
        wh.save_state(state, run)
        run_steps(wh, "", run, ["gold"])


#: A week of deliveries that turned out to be faulty.
FAULTY_SYNCS = (70085, 70098)


def faulty_syncs_withdrawal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdraw a week of deliveries after the last run; every silver row that this changes."""
    wh = new_warehouse(spark, "withdrawal")
    run = wh.schedule.runs - 1
    run_steps(wh, source_dir, run, ["land", "silver"])
    before = {n: wh.read("silver", n) for n in SPECS}
    withdraw_syncs(wh, *FAULTY_SYNCS, run)
    return _silver_changes(wh, before)


#: Runs that took place in a schedule with missed days.
RUNS_HELD = (0, 1, 5, 12, 40, 41, 90)


def replay_runs(wh: Warehouse, source_dir: str, runs: Iterable[int]) -> DataFrame:
    """Refresh a warehouse run by run; every table's row count after each run."""
    rows = []
    for run in runs:
        result = run_steps(wh, source_dir, run, fail_on_checks=False)
        rows += [(result.run_ts, table, count) for table, count in table_counts(wh).items()]
    return wh.spark.createDataFrame(rows, "run_ts timestamp, table_name string, rows bigint")


def refresh_after_missed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts after each run when days were missed and the next run caught up."""
    return replay_runs(new_warehouse(spark, "missed-runs"), source_dir, RUNS_HELD)


#: Runs a week apart, the last of them the last of the schedule.
WEEKLY_RUNS = range(6, 91, 7)


def sales_change_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """What weekly loads of sales changes did to the stored silver table, and how many rows they wrote.

    The first load writes the table, each later one only the rows that it adds,
    changes or removes. Counts are read back from the table and from the load's files.
    """
    wh, name, state, rows = new_warehouse(spark, "sales-merge"), "silver_sales_info", {}, []
    for number, run in enumerate(WEEKLY_RUNS, 1):
        land_run(wh, source_dir, run, ["sales_info"])
        load_silver(wh, name, run, state)
        wh.save_state(state, run)
        table, total = wh.keyed[name], wh.read("silver", name).count()
        load = wh.schedule.last_sync("crm", run)
        counts = table.load_counts(load) if load in table.loads else {} if table.loads else {"added": total}
        rows.append((number, total, *[counts.get(c, 0) for c in ("added", "changed", "removed")], sum(counts.values())))
    return spark.createDataFrame(rows, "load_no int, rows bigint, inserted_keys bigint, updated_keys bigint, "
                                       "removed_keys bigint, rows_written bigint")
