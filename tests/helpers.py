"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from lakeshore.schemas import BRONZE_TABLES


def canon(value) -> str:
    if value is None:
        return "<NULL>"
    try:
        import pandas as pd
        if value is pd.NaT:
            return "<NULL>"
    except ImportError:
        pass
    if isinstance(value, float):
        if math.isnan(value):
            return "<NULL>"
        return f"{value:.9g}"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(canon(v) for v in value) + "]"
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    return str(value)


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in df.collect())


def duck_rows(sql: str, source_dir: str, tables=BRONZE_TABLES) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = Counter(tuple(canon(v) for v in row) for row in cur.fetchall())
    return cols, rows


def assert_same(df, sql: str, source_dir: str, ignore: tuple[str, ...] = ()) -> None:
    cols, expected = duck_rows(sql, source_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = spark_rows(df)
    if ignore:
        got = Counter(tuple(r[i] for i in keep) for r in got.elements())
        expected = Counter(tuple(r[i] for i in keep) for r in expected.elements())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}; extra sample {list(extra)[:3]}")
