"""Restated revenue and a full refresh, against tables that DuckDB builds sync by sync."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from lakeshore.plans.backfill import revenue_restatements
from lakeshore.plans.inventory import full_refresh
from lakeshore.plans.reference_sql import reference_sql
from lakeshore.plans.silver import SPECS
from lakeshore.schemas import BRONZE_TABLES

FIRST = dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc)


def _raw_tables(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BRONZE_TABLES:
        con.execute(f"CREATE TABLE raw_{t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM raw_{t}")
    return con


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_restatements_equal_a_replay_of_all_runs(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    con, before, expected = _raw_tables(source_dir), {}, set()
    for run in range(91):
        con.execute(f"CREATE OR REPLACE VIEW sales_info AS SELECT * FROM raw_sales_info WHERE _sync_id <= {70001 + 2 * run}")
        now = defaultdict(lambda: (0, 0), {m: (r, n) for m, r, n in con.execute(
            f"SELECT date_trunc('month', sales_order_date)::DATE, sum(coalesce(sales_amount, 0))::BIGINT, count(*) "
            f"FROM ({reference_sql('silver_sales_info')}) WHERE sales_order_date IS NOT NULL GROUP BY 1").fetchall()})
        run_ts = FIRST + dt.timedelta(days=run)
        for month in {*now, *before} if run else ():
            old, new = before.get(month, (0, 0)), now[month]
            if old != new and (month.year, month.month) < (run_ts.year, run_ts.month):
                expected.add((run_ts.replace(tzinfo=None), month, old[0], new[0], old[1], new[1]))
        before = dict(now)
    got = revenue_restatements(spark, source_dir).collect()
    assert expected and len(got) == len(expected)
    assert {(r[0].replace(tzinfo=None), *r[1:]) for r in got} == expected


def test_full_refresh_lists_what_late_rows_change(spark, sf_small):
    con, expected = _raw_tables(sf_small), set()
    # In one single sync no row is late.
    tables = []
    for one_sync in (False, True):
        for t in BRONZE_TABLES:
            columns = "* REPLACE (70001 AS _sync_id)" if one_sync else "*"
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT {columns} FROM raw_{t}")
        tables.append({})
        for name, spec in SPECS.items():
            rows = con.execute(f"SELECT * EXCLUDE (dwh_create_date) FROM ({reference_sql(name)})").fetchall()
            tables[-1].update({(name, *r[:len(spec.keys)]): r for r in rows})
    old, new = tables
    for key in {*old, *new}:
        if old.get(key) != new.get(key):
            name, first, second = (*key, None)[:3]
            change = "added" if key not in old else "removed" if key not in new else "changed"
            expected.add((name, None if first is None else str(first), second, change))
    got = full_refresh(spark, sf_small).collect()
    assert expected and len(got) == len(expected) and set(map(tuple, got)) == expected
