"""Per-run results computed in one pass equal replaying the runs one by one."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshore.plans import backfill as B
from lakeshore.plans.history import SNAPSHOT_COLUMNS
from lakeshore.plans.refresh import eligible_new_rows, merge_batch
from lakeshore.plans.schedule import DEFAULT_SCHEDULE
from lakeshore.plans.silver import OUTPUT_COLUMNS, SPECS, build_silver, cleaned_rows
from lakeshore.operators.changes import FLOOR_TS
from lakeshore.sources.bronze import read_bronze
from lakeshore.schemas import SOURCE_SYSTEM

from brute_history import brute_snapshot, replay_counts_and_deltas
from helpers import spark_rows

FIRST = dt.datetime(2024, 1, 1, 6, 0)


@pytest.fixture(scope="module")
def replay(sf_small):
    counts, deltas = replay_counts_and_deltas(sf_small)
    snap = brute_snapshot(sf_small)
    for d in range(91):
        ts = FIRST + dt.timedelta(days=d)
        counts[(d, "dim_customers_snapshot")] = sum(1 for r in snap if r["valid_from"] <= ts)
    return counts, deltas


def _run(ts) -> int:
    return (ts.replace(tzinfo=None) - FIRST).days


def test_daily_refresh_counts(spark, sf_small, replay):
    counts, _ = replay
    got = {(_run(r.run_ts), r.table_name): r.rows for r in B.daily_refresh(spark, sf_small).collect()}
    assert got == counts


def test_silver_run_deltas(spark, sf_small, replay):
    _, deltas = replay
    got = {(_run(r.run_ts), r.table_name): (r.inserted_keys, r.updated_keys, r.removed_keys)
           for r in B.silver_run_deltas(spark, sf_small).collect()}
    assert got == deltas


def test_product_history_gives_each_runs_current_products(spark, sf_small):
    from lakeshore.plans.gold import product_rows

    columns = ["product_id", "product_number", "category_id", "product_cost"]
    rows = B.product_history_by_run(spark, sf_small).collect()
    bronze = read_bronze(spark, sf_small, "product_info")
    categories = read_bronze(spark, sf_small, "erp_px_cat_g1v2").limit(0)
    for run in (0, 17, 45, 90):
        built = build_silver(bronze.where(bronze._sync_id <= DEFAULT_SCHEDULE.last_sync("crm", run)), SPECS["silver_product_info"])
        want = sorted(map(tuple, product_rows(built, categories).select(*columns).collect()))
        held = [r for r in rows if _run(r.current_from) <= run and (r.current_to is None or run < _run(r.current_to))]
        assert sorted(tuple(r[c] for c in columns) for r in held) == want
    for a in rows:  # neighbouring rows of a product differ
        assert not any(a.current_to == b.current_from and a[1:4] == b[1:4] for b in rows if b.product_id == a.product_id)


@pytest.mark.parametrize("name", ["silver_customer_info", "silver_product_info",
                                  "silver_sales_info", "silver_erp_cust_az12"])
def test_incremental_merges_equal_one_pass_build(spark, sf_small, tmp_path, name):
    """Upserting every run's batch reproduces the one-pass table, stamps included."""
    from pyspark.sql import functions as F

    spec = SPECS[name]
    sched = DEFAULT_SCHEDULE
    bronze = read_bronze(spark, sf_small, spec.source)
    system = SOURCE_SYSTEM[spec.source]
    table, hwm, last = None, FLOOR_TS, None
    for d in range(sched.runs):
        upto = sched.last_sync(system, d)
        rows, new = eligible_new_rows(bronze, hwm, last, upto)
        agg = new.agg(F.max("_extracted_at").alias("h"), F.max("_sync_id").alias("s")).first()
        if agg["s"] is None:
            continue
        merged = merge_batch(table, cleaned_rows(rows, spec), spec,
                             F.lit(sched.run_ts_value(d)))
        path = str(tmp_path / f"r{d}")
        merged.write.parquet(path)
        table = spark.read.parquet(path)
        hwm, last = max(hwm, agg["h"].astimezone(dt.timezone.utc)), agg["s"]
    expected = spark_rows(build_silver(bronze, spec).select(*OUTPUT_COLUMNS[name]))
    assert spark_rows(table.select(*OUTPUT_COLUMNS[name])) == expected
