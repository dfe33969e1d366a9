"""Erased customers are gone from every file, and nobody else is."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshore.plans import erasure as E
from lakeshore.sources.bronze import read_bronze
from lakeshore.sources.tables import list_files


def _number(text):
    text = (text or "").strip()
    return int(text) if text.isdigit() else None


def test_deleted_customers_leave_every_table(spark, sf_mid):
    raw = read_bronze(spark, sf_mid, "customer_info").collect()
    last = {}
    for r in raw:
        if _number(r.cst_id) is not None:
            last.setdefault(_number(r.cst_id), {True: [], False: []})[r._op == "D"].append(r._extracted_at)
    ids = {k for k, v in last.items() if v[True] and max(v[True]) > max(v[False], default=min(v[True]).replace(year=1900))}
    keys = {r.cst_key for r in raw if _number(r.cst_id) in ids} - {r.cst_key for r in raw if _number(r.cst_id) not in ids}
    assert ids and keys

    wh = E.customer_tables(spark, sf_mid)
    files = {r.path for r in list_files(spark, wh.bronze_path("customer_info")).collect()}
    report = {r.table_name: r for r in E.erase_customers(wh, 90).collect()}
    assert set(report) == set(E.BY_ID | E.BY_KEY)
    assert (report["customer_info"].rows_before, report["customer_info"].rows_erased) == (
        len(raw), sum(_number(r.cst_id) in ids for r in raw))
    assert report["silver_customer_info"].rows_erased == report["dim_customers"].rows_erased == 0
    for table, strip in (("erp_cust_az12", lambda c: c.removeprefix("NAS")), ("erp_loc_a101", lambda c: c.replace("-", ""))):
        rows = [r.cid for r in read_bronze(spark, sf_mid, table).collect() if r.cid is not None]
        assert report[table].rows_erased == sum(strip(c) in keys for c in rows) > 0

    # Partitions without an erased row keep their files, and no file below the root holds one.
    kept = files & {r.path for r in list_files(spark, wh.bronze_path("customer_info")).collect()}
    assert kept
    stored = [p.rsplit("/", 1)[0] for p in {r.path for r in list_files(spark, wh.root).collect()}]
    for folder in set(stored):
        df = spark.read.parquet(folder)
        for column in {"cst_id", "customer_id"} & set(df.columns):
            if dict(df.dtypes)[column] == "bigint":
                assert df.where(F.col(column).isin(list(ids))).isEmpty(), folder
        if "cst_key" in df.columns:
            assert df.where(F.col("cst_key").isin(list(keys))).isEmpty(), folder
    assert all(r.rows_erased == 0 for r in E.erase_customers(wh, 90).collect())
