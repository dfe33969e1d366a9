"""Batch landing: partitioned by extraction date, idempotent per sync, registered in place."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshore.sources.bronze import read_bronze
from lakeshore.sources.landing import land_changes, landed_files, read_landed, register_bronze

from helpers import spark_rows


def test_landing_a_sync_twice_keeps_one_copy(spark, sf_small, tmp_path):
    table = "customer_info"
    src = read_bronze(spark, sf_small, table)
    path = str(tmp_path / table)
    syncs = sorted(r[0] for r in src.select("_sync_id").distinct().collect())
    for s in syncs:
        land_changes(src.where(F.col("_sync_id") == s), path)
    first = syncs[0]
    before = {r.path for r in landed_files(spark, path).collect()}
    land_changes(src.where(F.col("_sync_id") == first), path)
    after = {r.path for r in landed_files(spark, path).collect()}
    untouched = {p for p in before if f"_sync_id={first}/" not in p}
    assert untouched <= after
    name = register_bronze(spark, table, path, "landing_test", str(tmp_path / "db"))
    assert spark_rows(read_landed(spark, name, table)) == spark_rows(src)
    parts = spark.sql(f"SHOW PARTITIONS {name}").count()
    assert parts == src.select(F.to_date("_extracted_at"), "_sync_id").distinct().count()
