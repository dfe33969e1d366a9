"""Merged bronze tables: the same rows in fewer files, whatever is landed again."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import functions as F

from lakeshore.plans.inventory import bronze_compaction
from lakeshore.schemas import BRONZE_SCHEMAS, BRONZE_TABLES
from lakeshore.sources import merging as M
from lakeshore.sources.bronze import read_bronze
from lakeshore.sources.tables import ensure_database

from helpers import spark_rows


def files(folder) -> set[str]:
    return {str(p) for p in Path(folder).rglob("*.parquet") if p.is_file()}


def test_merging_keeps_rows_and_replaces_deliveries_landed_again(spark, sf_small, tmp_path):
    table, root, layer = "sales_info", str(tmp_path / "sales"), f"merged_{uuid.uuid4().hex[:8]}"
    name, source = f"`{layer}`.`{table}`", read_bronze(spark, sf_small, "sales_info")
    ensure_database(spark, layer, str(tmp_path / "db"))
    M.create_merged(spark, name, table, root)

    def merge(rows):
        M.merge_landed(spark, name, table, M.land_apart(rows, root), root)
        return spark_rows(spark.table(name).select(*BRONZE_SCHEMAS[table].names))

    syncs = sorted(r[0] for r in source.select("_sync_id").distinct().collect())
    early = source.where(F.col("_sync_id") <= syncs[40])
    assert merge(early) == spark_rows(early)
    assert merge(source.where(F.col("_sync_id") > syncs[40])) == spark_rows(source)
    before = files(root)
    assert len(before) == source.select(F.to_date("_extracted_at")).distinct().count()
    again = source.where(F.col("_sync_id") == syncs[10])
    assert merge(again) == spark_rows(source)
    dates = {str(r[0]) for r in again.select(F.to_date("_extracted_at")).distinct().collect()}
    after = files(root)
    assert len(after) == len(before)
    assert {f for f in before - after} == {f for f in before if f.split("extracted_date=")[1][:10] in dates}
    assert merge(source.limit(0)) == spark_rows(source)


def test_large_dates_are_split_and_foreign_files_stay(spark, sf_small, tmp_path, monkeypatch):
    table, root, layer = "customer_info", str(tmp_path / "customers"), f"merged_{uuid.uuid4().hex[:8]}"
    name, source = f"`{layer}`.`{table}`", read_bronze(spark, sf_small, "customer_info")
    ensure_database(spark, layer, str(tmp_path / "db"))
    M.create_merged(spark, name, table, root)
    monkeypatch.setattr(M, "FILE_BYTES", 1000)
    landed = str(tmp_path / "landed_earlier")
    M.land_changes(source, landed)
    listed = files(landed)
    M.merge_landed(spark, name, table, landed, root)
    assert files(landed) == listed
    assert spark_rows(spark.table(name).select(*BRONZE_SCHEMAS[table].names)) == spark_rows(source)
    assert len(files(root)) <= len(listed)


def test_report_of_merged_files(spark, odd_dir):
    rows = bronze_compaction(spark, odd_dir).collect()
    found = {(r.table_name, r.extracted_date): r for r in rows}
    assert len(found) == len(rows)
    for table in BRONZE_TABLES:
        dates = read_bronze(spark, odd_dir, table).groupBy(F.to_date("_extracted_at").alias("d")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("_sync_id").alias("syncs")).collect()
        assert {d for t, d in found if t == table} == {r.d for r in dates}
        for r in dates:
            report = found[table, r.d]
            assert report.rows == r.rows and report.files_before >= r.syncs
            assert report.files_after == 1 and report.bytes_after > 0
