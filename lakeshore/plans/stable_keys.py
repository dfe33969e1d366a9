"""Surrogate keys that customers and products keep for good.

The keys of the gold dimensions are numbered anew on every run. Reports and history
rows that must keep their meaning use the keys given here: an id gets the next
free number on the first run whose dimension holds it, and never another one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.keys import id_bucket, surrogate_key
from lakeshore.plans.backfill import product_intervals
from lakeshore.plans.history import run_states
from lakeshore.plans.schedule import DEFAULT_SCHEDULE, TODAY, RunSchedule
from lakeshore.plans.silver import SPECS
from lakeshore.sources.bronze import read_bronze


def new_keys(given: DataFrame, ids: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Keys for the ``ids`` (``table_name, id``) of one run that have none yet.

    Append the result to ``given`` (``table_name, id, stable_key, first_run_ts``);
    nothing in it is ever changed. A repeated run gives no new keys.
    """
    fresh = ids.where("id is not null").distinct().join(given, ["table_name", "id"], "left_anti")
    numbered = surrogate_key(fresh, ["id"], "_n", [id_bucket("id")], ["table_name"])
    last = given.groupBy("table_name").agg(F.max("stable_key").alias("_last"))
    return numbered.join(F.broadcast(last), "table_name", "left").select(  # one row per dimension
        "table_name", "id", (F.coalesce("_last", F.lit(0)) + F.col("_n")).alias("stable_key"),
        F.lit(run_ts).alias("first_run_ts"))


def persistent_dimension_keys(spark: SparkSession, source_dir: str, schedule: RunSchedule = DEFAULT_SCHEDULE,
                              today: dt.date = TODAY) -> DataFrame:
    """The keys that all runs of ``schedule`` have given, computed in one pass."""
    spec = SPECS["silver_customer_info"]
    customers = run_states(read_bronze(spark, source_dir, spec.source), spec, schedule, today).select(
        F.lit("dim_customers").alias("table_name"), F.col("cst_id").alias("id"), "from_step")
    products = product_intervals(spark, source_dir, schedule, today).where("prd_end_date is null").select(
        F.lit("dim_products").alias("table_name"), F.col("prd_id").alias("id"), "from_step")
    first = customers.union(products).where("id is not null").groupBy("table_name", "id").agg(
        F.min("from_step").alias("run"))
    keyed = surrogate_key(first, ["run", "id"], "stable_key", [F.col("run"), id_bucket("id")], ["table_name"])
    return keyed.select("table_name", "id", "stable_key", schedule.run_ts("run").alias("first_run_ts"))
