"""Type-2 history: the one-pass backfill equals replaying every daily run."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from lakeshore.plans import history as H
from lakeshore.plans import inventory
from lakeshore.plans.gold import dim_customers
from lakeshore.plans.schedule import DEFAULT_SCHEDULE
from lakeshore.plans.silver import SPECS, build_silver
from lakeshore.sources.bronze import read_bronze

from brute_history import brute_snapshot
from helpers import canon, spark_rows

UTC = dt.timezone.utc


def _canon_rows(rows: list[dict], cols: list[str]) -> Counter:
    return Counter(tuple(canon(r[c]) for c in cols) for r in rows)


@pytest.fixture(scope="module")
def backfill(spark, sf_mid):
    return H.backfill_snapshot(spark, sf_mid).cache()


def test_backfill_equals_replayed_runs(backfill, sf_mid):
    expected = _canon_rows(brute_snapshot(sf_mid), H.SNAPSHOT_COLUMNS)
    got = spark_rows(backfill.select(*H.SNAPSHOT_COLUMNS))
    assert got == expected, (list((expected - got).items())[:3], list((got - expected).items())[:3])


def test_backfill_equals_replayed_runs_on_odd_rows(spark, odd_dir):
    """NULL and repeated keys, and customers that share one location key."""
    expected = _canon_rows(brute_snapshot(odd_dir), H.SNAPSHOT_COLUMNS)
    got = spark_rows(H.backfill_snapshot(spark, odd_dir).select(*H.SNAPSHOT_COLUMNS))
    assert got == expected, (list((expected - got).items())[:3], list((got - expected).items())[:3])


def test_history_invariants(backfill):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    assert backfill.where(F.col("valid_to").isNull()).groupBy("customer_id").count() \
        .where("count > 1").count() == 0
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    overlaps = backfill.withColumn("next_from", F.lead("valid_from").over(w)).where(
        F.col("next_from").isNotNull()
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("next_from"))))
    assert overlaps.count() == 0


def test_spark_daily_steps_equal_backfill(spark, sf_small, tmp_path):
    """Run the daily snapshot step for every run with Spark and compare."""
    sched = DEFAULT_SCHEDULE
    raw = {t: read_bronze(spark, sf_small, t) for t in
           ("customer_info", "erp_loc_a101", "erp_cust_az12")}
    hist = None
    for d in range(sched.runs):
        seen = {}
        for t, df in raw.items():
            system = "crm" if t == "customer_info" else "erp"
            spec = SPECS[f"silver_{t}"]
            seen[t] = build_silver(df.where(df["_sync_id"] <= sched.last_sync(system, d)), spec)
        dim = dim_customers(seen["customer_info"], seen["erp_loc_a101"], seen["erp_cust_az12"])
        hist = H.extend_snapshot(hist, dim, sched.run_ts_value(d))
        path = str(tmp_path / f"run{d}")
        hist.write.parquet(path)
        hist = spark.read.parquet(path)
    expected = spark_rows(hist.select(*H.SNAPSHOT_COLUMNS))
    got = spark_rows(H.backfill_snapshot(spark, sf_small).select(*H.SNAPSHOT_COLUMNS))
    assert got == expected


def test_snapshot_rejects_bad_runs(spark):
    rows = [(1, 1, "CU1", "A", "B", "A B", "Single", "Male", "DE", None, None)]
    cols = H.DIM_CUSTOMER_COLUMNS
    dim = spark.createDataFrame(rows, "customer_key long, customer_id long, customer_number string,"
                                " customer_firstname string, customer_lastname string,"
                                " customer_fullname string, customer_marital_status string,"
                                " customer_gender string, customer_country string,"
                                " customer_birth_date date, customer_created_on date").select(*cols)
    t1 = dt.datetime(2024, 1, 2, tzinfo=UTC)
    hist = H.extend_snapshot(None, dim, t1)
    with pytest.raises(H.SnapshotError):
        H.extend_snapshot(hist, dim, dt.datetime(2024, 1, 1, tzinfo=UTC))
    with pytest.raises(H.SnapshotError):
        H.extend_snapshot(hist, dim.unionByName(dim), dt.datetime(2024, 1, 3, tzinfo=UTC))


def test_change_time_history_equals_replayed_instants(spark, sf_small):
    from brute_history import brute_change_time_history

    cols = ["customer_id", *H.TRACKED, "valid_from", "valid_to"]
    expected = _canon_rows(brute_change_time_history(sf_small), cols)
    got = spark_rows(H.customer_history_by_change_time(spark, sf_small).select(*cols))
    assert got == expected, (list((expected - got).items())[:3], list((got - expected).items())[:3])


def test_history_reports_follow_snapshot(spark, sf_mid, backfill):
    """Reports over the history agree with direct computations on the brute-force rows."""
    rows = brute_snapshot(sf_mid)
    as_of = dt.datetime(2024, 2, 15, 12, 0)
    exp_as_of = Counter(r["customer_id"] for r in rows if r["valid_from"] <= as_of
                        and (r["valid_to"] is None or as_of < r["valid_to"]))
    got_as_of = Counter(r.customer_id for r in H.customers_as_of(spark, sf_mid).collect())
    assert got_as_of == exp_as_of

    by_id: dict[int, list[dict]] = {}
    for r in rows:
        by_id.setdefault(r["customer_id"], []).append(r)
    moves = Counter()
    for cid, vs in by_id.items():
        vs.sort(key=lambda r: r["valid_from"])
        for a, b in zip(vs, vs[1:]):
            if a["customer_country"] != b["customer_country"]:
                moves[(cid, a["customer_country"], b["customer_country"], b["valid_from"])] += 1
    got_moves = Counter((r.customer_id, r.from_country, r.to_country,
                         r.changed_at.replace(tzinfo=None))
                        for r in H.customer_country_moves(spark, sf_mid).collect())
    assert got_moves == moves

    opened, closed = Counter(r["valid_from"] for r in rows), Counter(
        r["valid_to"] for r in rows if r["valid_to"] is not None)
    exp_runs = {t: (opened.get(t, 0), closed.get(t, 0)) for t in set(opened) | set(closed)}
    got_runs = {r.run_ts.replace(tzinfo=None): (r.opened, r.closed)
                for r in H.snapshot_run_changes(spark, sf_mid).collect()}
    assert got_runs == exp_runs

    latest = sorted(rows, key=lambda r: (-r["valid_from"].timestamp(), r["customer_id"]))[:5]
    got_latest = [(r.customer_id, r.valid_from.replace(tzinfo=None))
                  for r in H.snapshot_latest_versions(spark, sf_mid).collect()]
    assert sorted(got_latest) == sorted((r["customer_id"], r["valid_from"]) for r in latest)


def test_publishing_works_out_customer_states_once(spark, sf_small, monkeypatch):
    plans, backfill = [], inventory.backfill_snapshot

    def planned(*args, **named):
        history = backfill(*args, **named)
        plans.append(history._jdf.queryExecution().executedPlan().toString())
        return history

    monkeypatch.setattr(inventory, "backfill_snapshot", planned)
    inventory.publish_all(inventory.new_warehouse(spark, "catalog"), sf_small)
    assert "customer_info.parquet" not in plans[0] and "erp_loc_a101.parquet" in plans[0]
