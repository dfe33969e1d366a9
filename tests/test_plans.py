"""Jobs are only declared when built, and reports do no work they don't show."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.keys import id_bucket, surrogate_key
from lakeshore.plans import analytics, gold, history, silver

JOBS = [silver.silver_sales_info, gold.fact_orders_job, history.dim_customers_snapshot,
        analytics.revenue_by_country_category, analytics.basket_pairs]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_building_a_query_starts_no_job(spark, sf_small, job):
    sc = spark.sparkContext
    group = f"build-{job.__name__}"
    sc.setJobGroup(group, "building only")
    try:
        job(spark, sf_small)
        assert not list(sc.statusTracker().getJobIdsForGroup(group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reports_number_rows_only_for_a_key_they_return(spark, sf_small):
    assert "row_number()" in _optimized(gold.fact_orders_job(spark, sf_small))
    for job in (analytics.revenue_by_country_category, analytics.shipping_lag_by_month,
                analytics.revenue_by_demographics, analytics.customer_cohort_retention):
        assert "row_number()" not in _optimized(job(spark, sf_small)), job.__name__


def test_large_tables_are_numbered_with_one_shuffle_and_one_sort(spark):
    rows = spark.range(100).selectExpr("id", "id % 7 AS part")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = surrogate_key(rows, ["part", "id"], "key", buckets=[F.col("part"), id_bucket("id")],
                                 large=True)
        plan = numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above, below = plan[plan.index("row_number"):].split("ShuffledHashJoin", 1)
    assert above.count("Sort [") == 1 and "Exchange" not in above
    assert "Sort [" not in below[:below.index("Range")] and below[:below.index("Range")].count("Exchange") == 1
    assert [r.key for r in numbered.orderBy("part", "id").collect()] == list(range(1, 101))
