"""Brute-force customer history: replay every daily run with DuckDB.

Each run rebuilds ``dim_customers`` from the reference SQL over views that
hide syncs the run has not seen yet, then applies the snapshot rules row by
row in Python. Slow, simple and independent of the Spark implementation.
"""

from __future__ import annotations

import datetime as dt

import duckdb

from lakeshore.plans.reference_sql import reference_sql
from lakeshore.schemas import BRONZE_TABLES, SOURCE_SYSTEM

FIRST_RUN = dt.datetime(2024, 1, 1, 6, 0)
FIRST_SYNC = {"crm": 70001, "erp": 70002}
TRACKED = ("customer_marital_status", "customer_gender", "customer_country")


def dims_by_run(source_dir: str, runs: int = 91):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BRONZE_TABLES:
        con.execute(f"CREATE TABLE raw_{t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    sql = reference_sql("dim_customers")
    for d in range(runs):
        for t in BRONZE_TABLES:
            bound = FIRST_SYNC[SOURCE_SYSTEM[t]] + 2 * d
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM raw_{t} WHERE _sync_id <= {bound}")
        cur = con.execute(sql)
        cols = [c[0] for c in cur.description]
        yield d, [dict(zip(cols, r)) for r in cur.fetchall()]


def brute_snapshot(source_dir: str, runs: int = 91) -> list[dict]:
    closed: list[dict] = []
    open_: dict[int, dict] = {}
    for d, dim in dims_by_run(source_dir, runs):
        ts = FIRST_RUN + dt.timedelta(days=d)
        current = {r["customer_id"]: r for r in dim if r["customer_id"] is not None}
        for cid, row in list(open_.items()):
            new = current.get(cid)
            if new is None or any(new[c] != row[c] for c in TRACKED):
                closed.append({**row, "valid_to": ts})
                del open_[cid]
        for cid, row in current.items():
            if cid not in open_:
                open_[cid] = {**row, "valid_from": ts, "valid_to": None}
    return closed + list(open_.values())


def dim_counts(source_dir: str, runs: int = 91) -> dict[int, int]:
    return {d: len(dim) for d, dim in dims_by_run(source_dir, runs)}


def brute_change_time_history(source_dir: str) -> list[dict]:
    """Versions in change time: rebuild the tracked columns after every instant."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BRONZE_TABLES:
        con.execute(f"CREATE TABLE raw_{t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    instants = con.execute(
        "SELECT DISTINCT _extracted_at, epoch_us(_extracted_at) FROM (SELECT _extracted_at "
        "FROM raw_customer_info UNION ALL SELECT _extracted_at FROM raw_erp_loc_a101) "
        "ORDER BY 1").fetchall()
    sql = reference_sql("dim_customers")
    state: dict[int, tuple] = {}
    out: list[dict] = []
    for t, micros in instants:
        for name in BRONZE_TABLES:
            # One delivery holding every row seen so far: no row counts as late.
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * REPLACE (1 AS _sync_id) "
                        f"FROM raw_{name} WHERE epoch_us(_extracted_at) <= {micros}")
        rows = con.execute(f"SELECT customer_id, {', '.join(TRACKED)} FROM ({sql}) "
                           "WHERE customer_id IS NOT NULL").fetchall()
        now = {r[0]: tuple(r[1:]) for r in rows}
        for cid, vals in list(state.items()):
            if now.get(cid) != vals:
                out[-1 - [o["customer_id"] for o in reversed(out)].index(cid)]["valid_to"] = t
                del state[cid]
        for cid, vals in now.items():
            if cid not in state:
                state[cid] = vals
                out.append({"customer_id": cid, **dict(zip(TRACKED, vals)),
                            "valid_from": t, "valid_to": None})
    return out


SILVER = ["silver_customer_info", "silver_product_info", "silver_sales_info",
          "silver_erp_cust_az12", "silver_erp_loc_a101", "silver_erp_px_cat_g1v2"]
SILVER_KEYS = {"silver_customer_info": ["cst_id"], "silver_product_info": ["prd_id"],
               "silver_sales_info": ["sales_order_id", "sales_prd_key"],
               "silver_erp_cust_az12": ["cst_id"], "silver_erp_loc_a101": ["cid"],
               "silver_erp_px_cat_g1v2": ["id"]}


def replay_tables(source_dir: str, runs: int = 91):
    """Yield ``(run, {table: rows})`` for the silver and gold tables after each run."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BRONZE_TABLES:
        con.execute(f"CREATE TABLE raw_{t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    for d in range(runs):
        for t in BRONZE_TABLES:
            bound = FIRST_SYNC[SOURCE_SYSTEM[t]] + 2 * d
            con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM raw_{t} WHERE _sync_id <= {bound}")
        out = {}
        for name in SILVER + ["dim_customers", "dim_products", "fact_orders"]:
            cur = con.execute(reference_sql(name))
            cols = [c[0] for c in cur.description]
            out[name] = [dict(zip(cols, r)) for r in cur.fetchall()]
        yield d, out


def replay_counts_and_deltas(source_dir: str, runs: int = 91):
    counts, deltas = {}, {}
    previous = {name: {} for name in SILVER}
    for d, tables in replay_tables(source_dir, runs):
        for name, rows in tables.items():
            counts[(d, name)] = len(rows)
        for name in SILVER:
            keys = SILVER_KEYS[name]
            now = {tuple(r[k] for k in keys): tuple((c, v) for c, v in r.items()
                                                    if c != "dwh_create_date")
                   for r in tables[name]}
            old = previous[name]
            deltas[(d, name)] = (
                sum(1 for k in now if k not in old),
                sum(1 for k in now if k in old and now[k] != old[k]),
                sum(1 for k in old if k not in now))
            previous[name] = now
    return counts, deltas
