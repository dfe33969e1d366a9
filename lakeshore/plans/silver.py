"""Silver tables: cleaned, one row per key, built from bronze change rows.

Each table is described by a :class:`SilverSpec`: which rows carry a key, how
a row is cleaned, what the key is and which row of a key wins. The same spec
drives the one-pass build over all rows (:func:`build_silver`), the daily
incremental upsert (:mod:`lakeshore.plans.refresh`), the streaming upsert
(:mod:`lakeshore.streaming.silver`) and the per-run history used for type-2
backfills (:mod:`lakeshore.plans.history`).

A load sees only rows stamped after the high-water mark of their sync. Among a
key's rows, those at or before its latest delete are ignored; a key left with
none is absent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import cleanse as C
from lakeshore.operators.changes import (OP, SYNC, TS, best_after_last_delete, latest_per_key,
                                         not_late)
from lakeshore.plans.schedule import DEFAULT_SCHEDULE, TODAY, RunSchedule
from lakeshore.sources.bronze import read_bronze


@dataclass(frozen=True)
class SilverSpec:
    name: str
    source: str
    keys: list[str]
    columns: list[str]
    # Rows that carry a usable key.
    has_key: Callable[[], Column]
    # Cleaned columns (and helper columns) computed from one raw row.
    clean: Callable[[dt.date], dict[str, Column]]
    # None: the latest extraction wins. Otherwise: preference order, ascending.
    preference: Callable[[], list[Column]] | None = None
    tie_break: Callable[[], list[Column]] = lambda: []
    helpers: list[str] = field(default_factory=list)


def _customer_clean(today: dt.date) -> dict[str, Column]:
    return {
        "cst_id": C.parse_decimal_id("cst_id"),
        "cst_key": F.col("cst_key"),
        "cst_firstname": C.trim_text("cst_firstname"),
        "cst_lastname": C.trim_text("cst_lastname"),
        "cst_marital_status": C.decode("cst_marital_status", C.MARITAL_STATUS),
        "cst_gender": C.decode("cst_gndr", C.GENDER_CODE),
        "cst_create_date": C.text_date("cst_create_date"),
        "_raw_id": F.col("cst_id"),
    }


def _customer_preference() -> list[Column]:
    return [F.col("cst_create_date").isNull(), -F.unix_date(F.col("cst_create_date")),
            -F.unix_micros(F.col(TS)), F.col("_raw_id")]


def _product_clean(today: dt.date) -> dict[str, Column]:
    return {
        "prd_id": F.col("prd_id"),
        "cat_id": C.category_id("prd_key"),
        "prd_key": C.product_number("prd_key"),
        "prd_name": F.col("prd_nm"),
        "prd_cost": C.number_or_default("prd_cost", 0),
        "prd_line": C.decode("prd_line", C.PRODUCT_LINE),
        "prd_start_date": C.text_date("prd_start_dt"),
        "_raw_key": F.col("prd_key"),
    }


def _sales_clean(today: dt.date) -> dict[str, Column]:
    return {
        "sales_order_id": F.col("sls_ord_num"),
        "sales_prd_key": F.col("sls_prd_key"),
        "sales_cst_id": F.col("sls_cust_id"),
        "sales_order_date": C.int_to_date("sls_order_dt"),
        "sales_ship_date": C.int_to_date("sls_ship_dt"),
        "sales_due_date": C.int_to_date("sls_due_dt"),
        "sales_amount": C.repair_amount("sls_sales", "sls_quantity", "sls_price"),
        "sales_qty": F.col("sls_quantity"),
        "sales_unit_price": C.repair_unit_price("sls_sales", "sls_quantity", "sls_price"),
    }


def _erp_cust_clean(today: dt.date) -> dict[str, Column]:
    return {
        "cst_id": C.strip_prefix("cid", "NAS"),
        "birth_date": C.null_if_not_before(C.text_date("bdate"), F.lit(today)),
        "gender": C.map_synonyms("gen", C.GENDER_SYNONYMS),
        "_raw_id": F.col("cid"),
    }


def _erp_loc_clean(today: dt.date) -> dict[str, Column]:
    return {
        "cid": C.remove_separator("cid", "-"),
        "cntry": C.standardize("cntry", C.COUNTRY_ALIASES),
        "_raw_id": F.col("cid"),
    }


def _erp_cat_clean(today: dt.date) -> dict[str, Column]:
    return {c: F.col(c) for c in ("id", "cat", "subcat", "maintenance")}


SPECS: dict[str, SilverSpec] = {
    "silver_customer_info": SilverSpec(
        name="silver_customer_info", source="customer_info", keys=["cst_id"],
        columns=["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
                 "cst_gender", "cst_create_date"],
        has_key=lambda: F.col("cst_id").isNotNull() & (F.col("cst_id") != ""),
        clean=_customer_clean, preference=_customer_preference, helpers=["_raw_id"]),
    "silver_product_info": SilverSpec(
        name="silver_product_info", source="product_info", keys=["prd_id"],
        columns=["prd_id", "cat_id", "prd_key", "prd_name", "prd_cost", "prd_line",
                 "prd_start_date"],
        has_key=lambda: F.col("prd_id").isNotNull(),
        clean=_product_clean, helpers=["_raw_key"]),
    "silver_sales_info": SilverSpec(
        name="silver_sales_info", source="sales_info", keys=["sales_order_id", "sales_prd_key"],
        columns=["sales_order_id", "sales_prd_key", "sales_cst_id", "sales_order_date",
                 "sales_ship_date", "sales_due_date", "sales_amount", "sales_qty",
                 "sales_unit_price"],
        has_key=lambda: F.col("sls_ord_num").isNotNull(),
        clean=_sales_clean),
    "silver_erp_cust_az12": SilverSpec(
        name="silver_erp_cust_az12", source="erp_cust_az12", keys=["cst_id"],
        columns=["cst_id", "birth_date", "gender"],
        has_key=lambda: F.col("cid").isNotNull(),
        clean=_erp_cust_clean, tie_break=lambda: [F.col("_raw_id")], helpers=["_raw_id"]),
    "silver_erp_loc_a101": SilverSpec(
        name="silver_erp_loc_a101", source="erp_loc_a101", keys=["cid"],
        columns=["cid", "cntry"],
        has_key=lambda: F.col("cid").isNotNull(),
        clean=_erp_loc_clean, tie_break=lambda: [F.col("_raw_id")], helpers=["_raw_id"]),
    "silver_erp_px_cat_g1v2": SilverSpec(
        name="silver_erp_px_cat_g1v2", source="erp_px_cat_g1v2", keys=["id"],
        columns=["id", "cat", "subcat", "maintenance"],
        has_key=lambda: F.col("id").isNotNull(),
        clean=_erp_cat_clean),
}

OUTPUT_COLUMNS = {
    name: spec.columns + (["prd_end_date"] if name == "silver_product_info" else [])
    + [TS, "dwh_create_date"]
    for name, spec in SPECS.items()
}


def cleaned_rows(bronze: DataFrame, spec: SilverSpec, today: dt.date = TODAY,
                 raw: tuple[str, ...] = ()) -> DataFrame:
    """Keyed change rows with cleaned columns, plus ``_op``, ``_sync_id``, ``_extracted_at``.

    The key filter runs first so it sits directly on the scan. ``raw`` keeps
    source columns alongside, prefixed ``raw_``.
    """
    cleaned = spec.clean(today)
    return (bronze.where(spec.has_key())
            .select(*[c.alias(n) for n, c in cleaned.items()],
                    *[F.col(c).alias(f"raw_{c}") for c in raw], OP, SYNC, TS))


def current_rows(rows: DataFrame, spec: SilverSpec, also: dict[str, Column] | None = None,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the winning cleaned row (see module docstring).

    ``carry`` names further columns of the winning row to keep.
    """
    payload = [c for c in spec.columns if c not in spec.keys] + [TS] + list(carry)
    if spec.name == "silver_product_info":
        payload = payload + ["_raw_key"]
    if spec.preference is None:
        return latest_per_key(rows, spec.keys, payload, tie_break=spec.tie_break(), also=also)
    return best_after_last_delete(rows, spec.keys, payload, spec.preference(), also=also)


def with_end_dates(products: DataFrame) -> DataFrame:
    """End each product version the day before the next version of the same raw
    key starts (versions ordered by id); the last stays open."""
    nxt = F.lead("prd_start_date").over(Window.partitionBy("_raw_key").orderBy("prd_id"))
    return products.withColumn("prd_end_date", F.date_sub(nxt, 1))


def finish(current: DataFrame, spec: SilverSpec, stamp: Column) -> DataFrame:
    """Final column order, the product end dates and the audit stamp."""
    if spec.name == "silver_product_info":
        current = with_end_dates(current)
    return current.withColumn("dwh_create_date", stamp).select(*OUTPUT_COLUMNS[spec.name])


def build_silver(bronze: DataFrame, spec: SilverSpec, schedule: RunSchedule = DEFAULT_SCHEDULE,
                 today: dt.date = TODAY, include_late: bool = False) -> DataFrame:
    """The silver table after every sync, in one pass over all change rows.

    Equal to loading the syncs one by one (late rows never load, unless
    ``include_late``); ``dwh_create_date`` is the start of the run that loaded
    the key's latest change.
    """
    source = bronze if include_late else not_late(bronze)
    rows = cleaned_rows(source, spec, today).withColumn("_run", schedule.first_run(spec.source))
    current = current_rows(rows, spec, also={"_last_run": F.max("_run")})
    return finish(current, spec, schedule.run_ts(F.col("_last_run")))


def silver_from_source(spark: SparkSession, source_dir: str, name: str,
                       include_late: bool = False) -> DataFrame:
    spec = SPECS[name]
    return build_silver(read_bronze(spark, source_dir, spec.source), spec,
                        include_late=include_late)


def all_silver(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: silver_from_source(spark, source_dir, name) for name in SPECS}


def silver_customer_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned CRM customers, one row per numeric customer id."""
    return silver_from_source(spark, source_dir, "silver_customer_info")


def silver_product_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with split keys, default cost, decoded line and end dates."""
    return silver_from_source(spark, source_dir, "silver_product_info")


def silver_sales_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales order lines with parsed dates and repaired amounts and unit prices."""
    return silver_from_source(spark, source_dir, "silver_sales_info")


def silver_erp_cust_az12(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics with conformed customer key, plausible birth date, gender."""
    return silver_from_source(spark, source_dir, "silver_erp_cust_az12")


def silver_erp_loc_a101(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations with conformed customer key and standardized country."""
    return silver_from_source(spark, source_dir, "silver_erp_loc_a101")


def silver_erp_px_cat_g1v2(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP product categories, passed through unchanged."""
    return silver_from_source(spark, source_dir, "silver_erp_px_cat_g1v2")
