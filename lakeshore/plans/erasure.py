"""Erasure of the personal data of customers that were deleted in the CRM.

A deleted customer's rows leave the raw tables, silver, the customer dimension
and its history, and no file that held one stays. In the landing area only the
partitions that hold such rows are written anew. Sales stay: they hold a number
that no longer leads to a person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.changes import OP, TS
from lakeshore.plans.gold import dim_customers
from lakeshore.plans.history import backfill_snapshot
from lakeshore.plans.inventory import new_warehouse
from lakeshore.plans.refresh import Warehouse, land_run, load_silver, silver_table, together
from lakeshore.plans.schedule import TODAY
from lakeshore.plans.silver import SPECS
from lakeshore.schemas import SNAPSHOT_TABLE
from lakeshore.sources.landing import PARTITIONS, register_bronze, replace_partitions
from lakeshore.sources.tables import stage

#: Tables with personal data, and the column by which a row belongs to a customer id or a customer key.
BY_ID = {"customer_info": "cst_id", "silver_customer_info": "cst_id", "dim_customers": "customer_id",
         SNAPSHOT_TABLE: "customer_id"}
BY_KEY = {"erp_cust_az12": "cst_id", "erp_loc_a101": "cid", "silver_erp_cust_az12": "cst_id", "silver_erp_loc_a101": "cid"}


def _cleaned_key(table: str) -> Column:
    """A raw row's customer id or key as silver holds it."""
    return SPECS[f"silver_{table}"].clean(TODAY)[(BY_ID | BY_KEY)[table]]


def deleted_customers(customers: DataFrame) -> DataFrame:
    """``id`` of every customer whose last raw row is a delete, late rows included."""
    deleted = F.max(F.when(F.col(OP) == "D", F.col(TS)))
    present = F.max(F.when(F.col(OP) != "D", F.col(TS)))
    return (customers.groupBy(_cleaned_key("customer_info").alias("id")).agg(deleted.alias("d"), present.alias("p"))
            .where("id is not null and d is not null and (p is null or d > p)").select("id"))


def keys_only_of(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """``id``: the customer keys that occur on rows of ``ids`` and on no other raw row."""
    rows = customers.where("cst_key is not null").select("cst_key", _cleaned_key("customer_info").alias("_id"))
    known = rows.join(ids.select(F.col("id").alias("_id"), F.lit(True).alias("_gone")), "_id", "left")
    return known.groupBy("cst_key").agg(F.count_if(F.col("_gone").isNull()).alias("n")).where("n = 0").select(
        F.col("cst_key").alias("id"))


def _without(rows: DataFrame, key: Column, ids: DataFrame) -> DataFrame:
    return rows.withColumn("_k", key).join(ids.select(F.col("id").alias("_k")), "_k", "left_anti").drop("_k")


def erase_landed(wh: Warehouse, table: str, ids: DataFrame) -> None:
    """Write the partitions of a raw table that hold rows of ``ids`` anew, without those rows."""
    rows, path = wh.spark.table(wh.qualified("bronze", table)), wh.bronze_path(table)
    doomed = rows.withColumn("_k", _cleaned_key(table)).join(ids.select(F.col("id").alias("_k")), "_k", "left_semi")
    parts = stage(wh.spark, doomed.select(*PARTITIONS).distinct(), "erased-partitions")
    rest = stage(wh.spark, _without(rows.join(parts, PARTITIONS, "left_semi"), _cleaned_key(table), ids), "erased-rest")
    if parts.isEmpty():
        return
    replace_partitions(wh.spark, path, rest.drop("extracted_date"), parts)
    register_bronze(wh.spark, table, path, wh.layers["bronze"], f"{wh.root}/bronze")


def erase_customers(wh: Warehouse, run: int) -> DataFrame:
    """Erase all deleted customers from a warehouse; rows before and rows erased per table.

    Versions of silver and gold tables that an earlier application wrote are not
    removed; see :meth:`Warehouse.retire`.
    """
    customers = wh.bronze("customer_info")
    ids = stage(wh.spark, deleted_customers(customers), "erased-ids")
    keys = stage(wh.spark, keys_only_of(customers, ids), "erased-keys")

    def erase(table: str) -> tuple[str, int, int]:
        gone = ids if table in BY_ID else keys
        layer = "bronze" if f"silver_{table}" in SPECS else "silver" if table in SPECS else "gold"
        before = wh.read(layer, table).count()
        if layer == "bronze":
            erase_landed(wh, table, gone)
        else:
            wh.publish(layer, table, _without(wh.read(layer, table), F.col((BY_ID | BY_KEY)[table]), gone), run)
            wh.retire(1, [table])
        return table, before, before - wh.read(layer, table).count()

    return wh.spark.createDataFrame(together(erase, BY_ID | BY_KEY), "table_name string, rows_before bigint, rows_erased bigint")


def customer_tables(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse with the raw, silver, gold and history tables of customers after the last run."""
    wh = new_warehouse(spark, "customers")
    run, names = wh.schedule.runs - 1, ("customer_info", "erp_loc_a101", "erp_cust_az12")
    land_run(wh, source_dir, run, names)
    together(lambda name: load_silver(wh, f"silver_{name}", run, {}), names)
    wh.publish("gold", "dim_customers", dim_customers(*[silver_table(wh, f"silver_{n}") for n in names]), run)
    wh.publish("gold", SNAPSHOT_TABLE, backfill_snapshot(spark, source_dir, wh.schedule), run)
    return wh


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase deleted customers from a warehouse that holds all runs; what each table lost."""
    wh = customer_tables(spark, source_dir)
    return erase_customers(wh, wh.schedule.runs - 1)
