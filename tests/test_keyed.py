"""Keyed tables: loads write only what changes, and readers see one row per key."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.changes import differences
from lakeshore.plans import inventory
from lakeshore.plans.refresh import Warehouse, land_run, load_silver
from lakeshore.plans.silver import OUTPUT_COLUMNS, SPECS, build_silver
from lakeshore.schemas import SOURCE_SYSTEM
from lakeshore.sources.bronze import read_bronze
from lakeshore.sources.keyed import KeyedTable
from lakeshore.sources.tables import list_files

from helpers import spark_rows


def _files(spark, folder):
    return {r.path: r.length for r in list_files(spark, folder).collect()}


def test_newest_change_of_each_key_counts(spark, tmp_path):
    full = str(tmp_path / "t" / "v1")
    spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id int, x string").write.parquet(full)
    table = KeyedTable.newest(spark, str(tmp_path / "t"), ["id"])
    schema = "id int, x string, _change string"
    table = table.write(spark.createDataFrame([(1, "A", "changed"), (3, "c", "added"), (None, None, "removed")], schema), 5)
    table = table.write(spark.createDataFrame([(3, "c", "removed"), (None, "N", "added")], schema), 9)
    assert spark_rows(table.read()) == spark_rows(spark.createDataFrame([(1, "A"), (2, "b"), (None, "N")], "id int, x string"))
    assert table == KeyedTable.newest(spark, str(tmp_path / "t"), ["id"])
    # A repeated load sees the table as it was before it, and an unfinished one is ignored.
    assert table.before(9).read().count() == 3 and table.before(9).read().where("id = 3").count() == 1
    spark.range(1).write.parquet(f"{full}.changes/load=12")
    (tmp_path / "t" / "v1.changes" / "load=12" / "_SUCCESS").unlink()
    assert KeyedTable.newest(spark, str(tmp_path / "t"), ["id"]) == table


def test_changes_meet_a_table_in_buckets_without_shuffling_it(spark, tmp_path):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [("a", "x", 1), ("a", None, 2), (None, "x", 3), ("b", "y", 4), ("c", "z", 5)]
        schema, folder = "k string, l string, v int", str(tmp_path / "t")
        table = KeyedTable.create(spark.createDataFrame(rows, schema), f"{folder}/v1", ["k", "l"], buckets=3)
        changes = [("a", "x", 10, "changed"), ("a", None, 2, "removed"), ("d", None, 6, "added"), ("b", "y", 4, "removed")]
        table = table.write(spark.createDataFrame(changes, f"{schema}, _change string"), 7)
        want = [("a", "x", 10), (None, "x", 3), ("c", "z", 5), ("d", None, 6)]
        assert spark_rows(table.read()) == spark_rows(spark.createDataFrame(want, schema))
        batch = spark.createDataFrame([("a", "x"), ("b", "y"), ("d", None), (None, "x")], "k string, l string")
        found = [("a", "x", 10), (None, "x", 3), ("d", None, 6)]
        assert spark_rows(table.matching(batch)) == spark_rows(spark.createDataFrame(found, schema))
        assert table == KeyedTable.newest(spark, folder, ["k", "l"]) and table.buckets == 3
        plan = spark.sql(table.sql(whole=True))._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_two_versions_in_buckets_are_compared_without_shuffling_them(spark, tmp_path):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        old = [("a", "x", 1), ("a", None, 2), (None, "x", 3), ("b", "y", 4), ("c", "z", None), (None, None, 6)]
        new = [("a", "x", 1), ("a", None, 7), (None, "y", 3), ("b", "y", 5), ("d", "z", 8), (None, None, 6)]
        versions = [KeyedTable.create(spark.createDataFrame(rows, "k string, l string, v int"), f"{tmp_path}/v{i}",
                                      ["k", "l"], buckets=3).read() for i, rows in enumerate((old, new))]
        found = differences(*versions, ["k", "l"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1  # of the rows with a NULL key
        assert set(map(tuple, found.collect())) == {
            ("a", None, "changed"), (None, "x", "removed"), (None, "y", "added"), ("b", "y", "changed"),
            ("c", "z", "removed"), ("d", "z", "added")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", ["silver_sales_info", "silver_product_info", "silver_customer_info"])
def test_a_load_touches_no_earlier_file(spark, sf_mid, tmp_path, name):
    """The table equals a build from all rows, also after reopening, repeating a load and folding."""
    from lakeshore.plans import refresh

    prefix, spec = f"t{uuid.uuid4().hex[:8]}_", SPECS[name]
    wh, state = Warehouse(spark, str(tmp_path), prefix=prefix), {}
    folder, columns = f"{tmp_path}/silver/{name}", [c for c in OUTPUT_COLUMNS[name] if c != "dwh_create_date"]
    for run in (0, 1, 20):
        before = _files(spark, folder) if run else {}
        size = wh.read("silver", name).count() if run else 0
        land_run(wh, sf_mid, run, [spec.source])
        load_silver(wh, name, run, state)
        assert bool(wh.keyed[name].buckets) == (name == "silver_sales_info")
        after = _files(spark, folder)
        assert before.items() <= after.items()
        new = after.keys() - before.keys()
        if run == 1 and new:
            assert spark.read.parquet(*new).count() < size / 5
    seen = read_bronze(spark, sf_mid, spec.source).where(
        F.col("_sync_id") <= wh.schedule.last_sync(SOURCE_SYSTEM[spec.source], 20))
    want = spark_rows(build_silver(seen, spec).select(*columns))
    assert spark_rows(wh.read("silver", name).select(*columns)) == want
    assert spark_rows(spark.table(wh.qualified("silver", name)).select(*columns)) == want
    again = Warehouse(spark, str(tmp_path), prefix=prefix)
    state[name] = (state[name][0].replace(year=1950), wh.schedule.last_sync(SOURCE_SYSTEM[spec.source], 1))
    load_silver(again, name, 20, state)
    assert spark_rows(again.read("silver", name).select(*columns)) == want
    refresh_after, refresh.FOLD_AFTER = refresh.FOLD_AFTER, 1
    try:
        again.fold("silver", name, 20)
    finally:
        refresh.FOLD_AFTER = refresh_after
    assert not again.keyed[name].loads and spark_rows(again.read("silver", name).select(*columns)) == want


def test_weekly_loads_write_what_they_change(spark, sf_small, monkeypatch):
    monkeypatch.setattr(inventory, "WEEKLY_RUNS", inventory.WEEKLY_RUNS[:5])
    spec, keys = SPECS["silver_sales_info"], SPECS["silver_sales_info"].keys
    bronze, before = read_bronze(spark, sf_small, "sales_info"), {}
    for row in inventory.sales_change_merge(spark, sf_small).collect():
        built = build_silver(bronze.where(F.col("_sync_id") <= 69999 + 14 * row.load_no), spec).drop("dwh_create_date")
        now = {tuple(r[k] for k in keys): r for r in built.collect()}
        added, removed = now.keys() - before.keys(), before.keys() - now.keys()
        changed = [k for k in now.keys() & before.keys() if now[k] != before[k]]
        assert tuple(row)[1:5] == (len(now), len(added), len(changed), len(removed))
        assert row.rows_written <= 2 * (len(added) + len(changed) + len(removed))
        before = now
