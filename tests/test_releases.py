"""Gold releases: complete, consistent, kept and removed as promised."""

from __future__ import annotations

import pytest

from lakeshore.plans import releases as R
from lakeshore.plans.gold import Star
from lakeshore.plans.inventory import new_warehouse
from lakeshore.plans.refresh import GOLD, run_steps
from lakeshore.plans.silver import SPECS, build_silver
from lakeshore.schemas import SOURCE_SYSTEM
from lakeshore.sources.bronze import read_bronze
from lakeshore.sources.tables import list_files, subfolders

from helpers import spark_rows


def _star(spark, source_dir, schedule, run):
    silver = {n: build_silver(read_bronze(spark, source_dir, s.source).where(
        f"_sync_id <= {schedule.last_sync(SOURCE_SYSTEM[s.source], run)}"), s) for n, s in SPECS.items()}
    return Star(silver)


def test_two_releases_stay_readable(spark, sf_small, monkeypatch):
    wh = new_warehouse(spark, "releases")
    store = R.Releases(wh)
    for run in (3, 4, 5):
        run_steps(wh, sf_small, run, ["land", "silver"])
        store.publish(run)
    assert list(store.stored()) == [4, 5] and store.current() == 5
    assert all(len(subfolders(spark, f"{wh.root}/releases/{t}")) == 2 for t in GOLD)
    want = _star(spark, sf_small, wh.schedule, 4)
    for table, df in store.tables(4).items():
        assert spark_rows(df) == spark_rows(getattr(want, table))
    store.switch(4)
    assert spark_rows(store.tables()["fact_orders"]) == spark_rows(store.tables(4)["fact_orders"])
    with pytest.raises(LookupError):
        store.switch(3)
    files = {t: {r.path for r in list_files(spark, f"{wh.root}/releases/{t}").collect()} for t in GOLD}
    monkeypatch.setattr(R, "fact_orders", lambda *_: 1 / 0)  # the third table fails
    with pytest.raises(ZeroDivisionError):
        store.publish(6)
    monkeypatch.undo()
    assert store.current() == 4 and list(store.stored()) == [4, 5]
    store.publish(5)  # a repeated run replaces only its own release
    assert store.current() == 5 and list(store.stored()) == [4, 5]
    left = {r.path for r in list_files(spark, f"{wh.root}/releases/fact_orders").collect()}
    assert {p for p in files["fact_orders"] if "/v00004-" in p} < left
    assert not left & {p for p in files["fact_orders"] if "/v00005-" in p}
