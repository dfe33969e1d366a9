"""Declared schemas of the bronze change tables and the table catalogue.

Every bronze table carries the source columns followed by four change
columns: the operation (``I``, ``U`` or ``D``), the log position, the
delivering sync and the extraction instant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

CHANGE_FIELDS = [
    T.StructField("_op", T.StringType()),
    T.StructField("_cdc_lsn", T.LongType()),
    T.StructField("_sync_id", T.LongType()),
    T.StructField("_extracted_at", T.TimestampType()),
]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields] + CHANGE_FIELDS)


S, L = T.StringType(), T.LongType()

BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "customer_info": _schema(
        ("cst_id", S), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", S)),
    "product_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", L), ("prd_line", S),
        ("prd_start_dt", S), ("prd_end_dt", S)),
    "sales_info": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", L),
        ("sls_ship_dt", L), ("sls_due_dt", L), ("sls_sales", L), ("sls_quantity", L),
        ("sls_price", L)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", S), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

# Source system of each bronze table: the CRM delivers odd syncs, the ERP even ones.
SOURCE_SYSTEM = {
    "customer_info": "crm",
    "product_info": "crm",
    "sales_info": "crm",
    "erp_cust_az12": "erp",
    "erp_loc_a101": "erp",
    "erp_px_cat_g1v2": "erp",
}

# Raw key columns of each bronze table, as the source system identifies a row.
RAW_KEYS = {
    "customer_info": ["cst_id"],
    "product_info": ["prd_id"],
    "sales_info": ["sls_ord_num", "sls_prd_key"],
    "erp_cust_az12": ["cid"],
    "erp_loc_a101": ["cid"],
    "erp_px_cat_g1v2": ["id"],
}

BRONZE_TABLES = list(BRONZE_SCHEMAS)

SILVER_OF = {name: f"silver_{name}" for name in BRONZE_TABLES}

GOLD_TABLES = ["dim_customers", "dim_products", "fact_orders"]

SNAPSHOT_TABLE = "dim_customers_snapshot"

#: Revenue by order date and customer country, kept up to date by a stream.
LIVE_REVENUE_TABLE = "live_revenue_by_country"


@dataclass(frozen=True)
class Layer:
    """A namespace of tables: one session-catalog database per layer."""

    name: str

    def qualify(self, table: str) -> str:
        return f"{self.name}.{table}"


BRONZE, SILVER, GOLD = Layer("bronze"), Layer("silver"), Layer("gold")
