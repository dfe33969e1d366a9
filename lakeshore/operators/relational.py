"""Small relational operators the table jobs are composed of."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.changes import FLOOR_TS


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns (``{source: target}``), dropping the rest."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def require_key(df: DataFrame, key: str, reject_empty: bool = False) -> DataFrame:
    """Drop rows with a NULL key; optionally also the empty text (a key of spaces passes).

    The comparison with ``''`` is made on the key as text, so numeric keys work.
    """
    c = F.col(key)
    cond = c.isNotNull()
    if reject_empty:
        cond = cond & (c.cast("string") != F.lit(""))
    return df.where(cond)


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Versions without an end date."""
    return df.where(F.col(end_col).isNull())


def stamp_audit(df: DataFrame, run_ts: dt.datetime | None = None,
                name: str = "dwh_create_date") -> DataFrame:
    """Add the processing time (``run_ts``, or the query's current time)."""
    return df.withColumn(name, F.lit(run_ts) if run_ts else F.current_timestamp())


def filter_by_scalar(df: DataFrame, one_row: DataFrame, column: str,
                     op: str = ">") -> DataFrame:
    """Keep rows whose ``column`` compares ``op`` with the single value of ``one_row``.

    The value is a scalar subquery, not a cross join, so the filter can still
    reach the scan.
    """
    value = one_row.select(one_row.columns[0]).scalar()
    c = F.col(column)
    cond = {">": c > value, ">=": c >= value, "<": c < value, "<=": c <= value,
            "=": c == value}[op]
    return df.where(cond)


def enrich(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, Sequence[str]]]
           ) -> DataFrame:
    """Chain of left equi-joins ``(lookup, df_column, lookup_column, attributes)``.

    Unmatched rows get NULL attributes; duplicate lookup keys multiply rows.
    """
    out = df
    for i, (lookup, left, right, attrs) in enumerate(lookups):
        lk = lookup.select(F.col(right).alias(f"_lk{i}"), *attrs)
        out = out.join(lk, out[left] == lk[f"_lk{i}"], "left").drop(f"_lk{i}")
    return out


def lookup_keys(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str, str]]
                ) -> DataFrame:
    """Swap natural keys for surrogate keys: ``(dim, fact_column, natural, surrogate)``.

    Orphan facts stay, with a NULL surrogate key.
    """
    return enrich(fact, [(d, f, n, [s]) for d, f, n, s in dims])


def preview(df: DataFrame, cols: Sequence[str] | None = None, where: Column | None = None,
            n: int = 5, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """A few rows, optionally filtered, projected and ordered (a spot check)."""
    out = df.where(where) if where is not None else df
    if cols:
        out = out.select(*cols)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def safe_cast(c: Column | str, to: str) -> Column:
    """Cast, giving NULL where the value does not convert."""
    return (F.col(c) if isinstance(c, str) else c).try_cast(to)


def high_water_mark(target: DataFrame, ts_col: str = "_extracted_at") -> Column:
    """Greatest ``ts_col`` of a target table as a scalar, or 1900-01-01 when empty."""
    return F.coalesce(target.select(F.max(ts_col)).scalar(), F.lit(FLOOR_TS))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``batch``, add new keys, keep the rest.

    Keys compare null-safely.
    """
    cond = reduce(lambda a, b: a & b, [target[k].eqNullSafe(batch[k]) for k in keys])
    return target.join(batch.select(*keys), cond, "left_anti").unionByName(
        batch.select(*target.columns))
