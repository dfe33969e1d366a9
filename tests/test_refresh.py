"""The daily refresh survives missed and failed runs, and leaves other tables alone."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from lakeshore.plans import refresh as R
from lakeshore.plans.history import SnapshotError, extend_snapshot
from lakeshore.plans.inventory import replay_runs
from lakeshore.plans.silver import OUTPUT_COLUMNS, SPECS
from lakeshore.schemas import SNAPSHOT_TABLE
from lakeshore.sources.tables import ForeignTable, register_external


def _warehouse(spark, tmp_path, name):
    return R.Warehouse(spark, str(tmp_path / name), prefix=f"t{uuid.uuid4().hex[:8]}_")


def _silver(wh):
    return {n: sorted(wh.read("silver", n).select(*[c for c in OUTPUT_COLUMNS[n] if c != "dwh_create_date"])
                      .collect(), key=repr) for n in SPECS}


@pytest.fixture(scope="module")
def undisturbed(spark, sf_small, tmp_path_factory):
    wh = _warehouse(spark, tmp_path_factory.mktemp("refresh"), "all")
    replay_runs(wh, sf_small, range(3))
    return wh


def test_a_run_catches_up_with_missed_ones(spark, sf_small, tmp_path, undisturbed):
    wh = _warehouse(spark, tmp_path, "missed")
    replay_runs(wh, sf_small, [0, 2])
    assert _silver(wh) == _silver(undisturbed)
    assert wh.read("gold", "fact_orders").count() == undisturbed.read("gold", "fact_orders").count()


def test_a_failed_run_ends_like_an_undisturbed_one_when_repeated(spark, sf_small, tmp_path, undisturbed,
                                                                  monkeypatch):
    wh = _warehouse(spark, tmp_path, "failed")
    replay_runs(wh, sf_small, [0, 1])
    for broken in ("rebuild_gold", "extend_history"):
        with monkeypatch.context() as m:
            def fail(*_):
                raise OSError("made to fail for this test")
            m.setattr(R, broken, fail)
            with pytest.raises(OSError):
                replay_runs(wh, sf_small, [2])
    replay_runs(wh, sf_small, [2])
    assert _silver(wh) == _silver(undisturbed)
    assert R.table_counts(wh) == R.table_counts(undisturbed)
    rows = [sorted(w.read("gold", SNAPSHOT_TABLE).collect(), key=repr) for w in (wh, undisturbed)]
    assert rows[0] == rows[1]


def test_opening_a_warehouse_keeps_tables_it_did_not_register(spark, tmp_path):
    wh = _warehouse(spark, tmp_path, "first")
    name = wh.qualified("silver", "reference_rates")
    spark.range(3).write.saveAsTable(name)
    R.Warehouse(spark, str(tmp_path / "second"), prefix=wh.prefix)
    assert spark.table(name).count() == 3
    with pytest.raises(ForeignTable):
        register_external(spark, name, str(tmp_path / "elsewhere"))


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/Los_Angeles"])
def test_snapshot_compares_instants_in_any_time_zone(spark, undisturbed, monkeypatch, zone):
    import time
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        history, current = (undisturbed.read("gold", t) for t in (SNAPSHOT_TABLE, "dim_customers"))
        last = undisturbed.schedule.run_ts_value(2)
        assert extend_snapshot(history, current, last).count() == history.count()
        if history.where("valid_from = timestamp'2024-01-03 06:00:00' or valid_to = timestamp'2024-01-03 06:00:00'").count():
            with pytest.raises(SnapshotError):
                extend_snapshot(history, current, last - dt.timedelta(hours=1))
    finally:
        monkeypatch.undo()
        time.tzset()
