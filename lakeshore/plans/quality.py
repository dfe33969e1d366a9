"""The declared data checks of the warehouse and the jobs that report them.

Fifteen not-null, six unique, two accepted-values and two relationship checks
over the silver and gold tables. The refresh runs them after the tables are
written, writes the report, and fails the run if any check is violated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.quality import (Check, check_accepted_values, check_relationship,
                                         check_unique, null_counts, run_checks)
from lakeshore.plans.gold import Star, fact_orders, star_from_source
from lakeshore.sources.tables import stage

NOT_NULL = [
    ("silver_customer_info", "cst_id"),
    ("silver_product_info", "prd_id"), ("silver_product_info", "prd_cost"),
    ("silver_sales_info", "sales_order_id"), ("silver_sales_info", "sales_qty"),
    ("silver_erp_cust_az12", "cst_id"),
    ("silver_erp_loc_a101", "cid"),
    ("silver_erp_px_cat_g1v2", "id"),
    ("dim_customers", "customer_key"), ("dim_customers", "customer_id"),
    ("dim_customers", "customer_fullname"),
    ("dim_products", "product_key"), ("dim_products", "product_id"),
    ("fact_orders", "order_key"), ("fact_orders", "order_id"),
]
UNIQUE = [
    ("silver_customer_info", "cst_id"), ("silver_erp_px_cat_g1v2", "id"),
    ("dim_customers", "customer_key"), ("dim_customers", "customer_id"),
    ("dim_products", "product_key"), ("fact_orders", "order_key"),
]
ACCEPTED_VALUES = [
    ("silver_customer_info", "cst_gender", ("Male", "Female", "n/a")),
    ("silver_customer_info", "cst_marital_status", ("Married", "Single", "n/a")),
]
RELATIONSHIPS = [
    ("fact_orders", "customer_key", "dim_customers", "customer_key"),
    ("fact_orders", "product_key", "dim_products", "product_key"),
]

SUITE: list[Check] = (
    [Check(t, c, "not_null") for t, c in NOT_NULL]
    + [Check(t, c, "unique") for t, c in UNIQUE]
    + [Check(t, c, "accepted_values", values=v) for t, c, v in ACCEPTED_VALUES]
    + [Check(t, c, "relationships", parent=p, field=f) for t, c, p, f in RELATIONSHIPS]
)


def star_tables(star: Star) -> dict[str, DataFrame]:
    return {**star.silver, "dim_customers": star.dim_customers,
            "dim_products": star.dim_products, "fact_orders": star.fact_orders}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL:
        by_table.setdefault(t, []).append(c)
    return _union([null_counts(tables[t], t, cols) for t, cols in by_table.items()])


def unique_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        check_unique(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"), "occurrences")
        for t, c in UNIQUE])


def accepted_values_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        check_accepted_values(tables[t], c, v).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(c).alias("value"), "occurrences")
        for t, c, v in ACCEPTED_VALUES])


def relationships_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        check_relationship(tables[t], c, tables[p], f).groupBy(c)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).cast("long").alias("value"), "occurrences")
        for t, c, p, f in RELATIONSHIPS])


def quality_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen declared not-null checks with their violating row counts."""
    return not_null_report(star_tables(star_from_source(spark, source_dir)))


def quality_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that occur more than once in the six declared unique columns."""
    return unique_report(star_tables(star_from_source(spark, source_dir)))


def quality_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the two declared accepted lists, with counts."""
    return accepted_values_report(star_tables(star_from_source(spark, source_dir)))


def quality_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys with no row in their dimension, with counts."""
    return relationships_report(star_tables(star_from_source(spark, source_dir)))


def written_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The silver and gold tables, written in dependency order and read back.

    Gold is built from the written silver tables and the fact from the written
    dimensions, so no table is computed twice.
    """
    source = star_from_source(spark, source_dir)
    silver = {n: stage(spark, source.silver[n], f"checked-{n}") for n in source.silver}
    star = Star(silver)
    dc = stage(spark, star.dim_customers, "checked-dim_customers")
    dp = stage(spark, star.dim_products, "checked-dim_products")
    fo = stage(spark, fact_orders(silver["silver_sales_info"], dc, dp), "checked-fact_orders")
    return {**silver, "dim_customers": dc, "dim_products": dp, "fact_orders": fo}


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 25 declared checks over the written tables, one report row each,
    written as the check report.

    The refresh calls :func:`lakeshore.operators.quality.raise_on_failures` on
    the written report to stop the run when a check fails.
    """
    report = run_checks(written_tables(spark, source_dir), SUITE)
    return stage(spark, report, "check-report")
