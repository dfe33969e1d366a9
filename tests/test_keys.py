"""Surrogate keys equal a global row number under any partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshore.functions.keys import id_bucket, surrogate_key

from helpers import spark_rows


@pytest.mark.parametrize("parts", [1, 7])
def test_keys_match_global_row_number(spark, parts):
    rnd = random.Random(7)
    # Made-up rows: NULL dates and ids, repeated dates, a hot date holding most rows.
    rows = []
    for i in range(3000):
        day = None if i % 97 == 0 else (5 if i % 3 == 0 else rnd.randint(0, 40))
        rows.append((day, None if i % 211 == 0 else i * 13 % 5000, f"SO{rnd.randint(0, 99999):08d}"))
    df = spark.createDataFrame(rows, "day int, id long, order_id string").repartition(parts)
    order = [F.col("day").asc_nulls_first(), F.col("order_id").asc_nulls_first(),
             F.col("id").asc_nulls_first()]
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("long"))
    got = surrogate_key(df, ["day", "order_id", "id"], "k",
                        buckets=[F.col("day"), F.substring("order_id", 1, 6)])
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)
    got1 = surrogate_key(df, ["id", "day", "order_id"], "k", buckets=[id_bucket("id", 64)])
    exp1 = df.withColumn("k", F.row_number().over(Window.orderBy(
        F.col("id").asc_nulls_first(), *order[:2])).cast("long"))
    assert spark_rows(got1.select(*exp1.columns)) == spark_rows(exp1)


def test_numbering_shuffles_the_rows_once(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        keyed = surrogate_key(spark.range(100), ["id"], "k", [id_bucket("id", 8)])
        plan = keyed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(threshold)
    assert "Exchange" not in plan[plan.index("row_number"):plan.index("SortMergeJoin")]


def test_shuffled_rows_hold_no_bucket(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        keyed = surrogate_key(spark.range(100), ["id"], "k", [id_bucket("id", 8)])
        plan = keyed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(threshold)
    rows = plan[plan.index("SortMergeJoin"):]
    assert "_bk" not in rows[rows.index("Exchange"):rows.index("Range")].split("\n", 1)[1]
