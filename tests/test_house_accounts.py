"""Lines of one customer are spread over tasks, however many they are."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import analytics
from lakeshore.plans.gold import Star, with_customers
from lakeshore.plans.silver import SPECS, build_silver
from lakeshore.schemas import BRONZE_SCHEMAS


def test_a_house_account_meets_its_row_in_several_tasks(spark):
    broadcast, merge = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(broadcast, "-1")
    spark.conf.set(merge, "false")
    try:
        lines = spark.range(1000).select(F.col("id").cast("string").alias("order_id"),
                                         F.when(F.col("id") > 9, 7).alias("sales_cst_id"))
        customers = spark.createDataFrame([(7, "x"), (8, "y"), (None, "z")], "customer_id int, name string")
        rows = with_customers(lines, customers, "order_id").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(broadcast)
        spark.conf.set(merge, "true")
    assert len(rows) == 1000 and sum(r.name == "x" for r in rows) == 990 and sum(r.name is None for r in rows) == 10
    assert len({r.task for r in rows if r.name == "x"}) > 1


REPORTS = {
    "order lines": lambda spark, star: star.order_lines(),
    "customer_cohort_retention": analytics.customer_cohort_retention,
    "order_amount_quantiles_by_country": analytics.order_amount_quantiles_by_country,
    "repeat_purchase_by_country": analytics.repeat_purchase_by_country,
}


@pytest.mark.parametrize("report", REPORTS.values(), ids=REPORTS)
def test_lines_are_not_dealt_out_by_customer_alone(spark, report):
    none = spark.sparkContext.emptyRDD()
    silver = {n: build_silver(spark.createDataFrame(none, BRONZE_SCHEMAS[s.source]), s) for n, s in SPECS.items()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = report(spark, Star(silver))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(sales_cst_id" in plan
    assert not re.search(r"hashpartitioning\(sales_cst_id#\w+, \d+\)", plan)
