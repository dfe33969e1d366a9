"""Gold star schema: the customer and product dimensions and the order-line fact.

Gold tables are rebuilt from silver on every run, and surrogate keys are
renumbered each time, so the fact is always rebuilt together with both
dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.cleanse import full_name
from lakeshore.functions.keys import id_bucket, surrogate_key
from lakeshore.plans.silver import SPECS, silver_from_source
from lakeshore.sources.tables import stage

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "customer_firstname",
    "customer_lastname", "customer_fullname", "customer_marital_status", "customer_gender",
    "customer_country", "customer_birth_date", "customer_created_on"]

DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_name", "product_number", "product_cost",
    "product_line", "category_id", "product_category_name", "product_subcategory_name",
    "product_maintenance", "product_start_date"]

FACT_COLUMNS = [
    "order_key", "order_id", "customer_key", "product_key", "order_date", "ship_date",
    "due_date", "total_amount", "order_qty", "product_unit_price"]


#: Parts in which a customer's order lines meet the customer's row.
LINE_PARTS = 8


def customer_rows(customers: DataFrame, locations: DataFrame, demographics: DataFrame
                  ) -> DataFrame:
    """Dimension rows without the surrogate key.

    Country comes from the location whose ``cid`` equals ``cst_key`` and birth
    date from the demographics row whose ``cst_id`` equals it; both ERP tables
    hold one row per key, so the left joins never multiply customers. Gender is
    the CRM value.
    """
    loc = locations.select(F.col("cid").alias("_loc_key"), F.col("cntry").alias("customer_country"))
    demo = demographics.select(F.col("cst_id").alias("_demo_key"),
                               F.col("birth_date").alias("customer_birth_date"))
    c = customers
    return (c.join(loc, c["cst_key"] == loc["_loc_key"], "left")
            .join(demo, c["cst_key"] == demo["_demo_key"], "left")
            .select(
                F.col("cst_id").alias("customer_id"),
                F.col("cst_key").alias("customer_number"),
                F.col("cst_firstname").alias("customer_firstname"),
                F.col("cst_lastname").alias("customer_lastname"),
                full_name("cst_firstname", "cst_lastname").alias("customer_fullname"),
                F.col("cst_marital_status").alias("customer_marital_status"),
                F.col("cst_gender").alias("customer_gender"),
                "customer_country", "customer_birth_date",
                F.col("cst_create_date").alias("customer_created_on")))


def dim_customers(customers: DataFrame, locations: DataFrame, demographics: DataFrame
                  ) -> DataFrame:
    """All customers; ``customer_key`` numbers them by ``customer_id``, NULL first."""
    keyed = surrogate_key(customer_rows(customers, locations, demographics), ["customer_id"],
                          "customer_key", buckets=[id_bucket("customer_id")])
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no end date) with category attributes, not numbered."""
    cat = categories.select(F.col("id").alias("_cat_key"),
                            F.col("cat").alias("product_category_name"),
                            F.col("subcat").alias("product_subcategory_name"),
                            F.col("maintenance").alias("product_maintenance"))
    current = products.where(F.col("prd_end_date").isNull())
    return (current.join(cat, current["cat_id"] == cat["_cat_key"], "left")
            .select(F.col("prd_id").alias("product_id"),
                    F.col("prd_name").alias("product_name"),
                    F.col("prd_key").alias("product_number"),
                    F.col("prd_cost").alias("product_cost"),
                    F.col("prd_line").alias("product_line"),
                    F.col("cat_id").alias("category_id"),
                    "product_category_name", "product_subcategory_name", "product_maintenance",
                    F.col("prd_start_date").alias("product_start_date")))


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products; ``product_key`` numbers them by start date, then id."""
    keyed = surrogate_key(product_rows(products, categories),
                          ["product_start_date", "product_id"], "product_key",
                          buckets=[F.col("product_start_date"), id_bucket("product_id")])
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def with_customers(lines: DataFrame, customers: DataFrame, order_id: str) -> DataFrame:
    """``lines`` with the columns of the customer named by ``sales_cst_id``, NULL where none matches.

    A house account may hold a large share of all lines, so they are dealt out
    by order as well, and each of the ``LINE_PARTS`` parts meets its own copy of the row.
    """
    copies = customers.withColumn("_copy", F.explode(F.array(*map(F.lit, range(LINE_PARTS)))))
    part = F.pmod(F.xxhash64(order_id), F.lit(LINE_PARTS)).cast("int")
    own = (F.col("sales_cst_id") == F.col("customer_id")) & (part == F.col("_copy"))
    return lines.join(copies, own, "left").drop("_copy")


def order_lines(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per sales line and matching current product version.

    Every column of the customer and the product row comes along; both may be
    numbered or not. A line whose product number matches no current version
    appears once with NULL product columns, and a customer id with no dimension
    row gives NULL customer columns. Orphans are kept.
    """
    s = sales
    lines = s.join(products, s["sales_prd_key"] == products["product_number"], "left")
    return (with_customers(lines, customers, "sales_order_id")
            .select(F.col("sales_order_id").alias("order_id"), "sales_prd_key", "sales_cst_id",
                    F.col("sales_order_date").alias("order_date"),
                    F.col("sales_ship_date").alias("ship_date"),
                    F.col("sales_due_date").alias("due_date"),
                    F.col("sales_amount").alias("total_amount"),
                    F.col("sales_qty").alias("order_qty"),
                    F.col("sales_unit_price").alias("product_unit_price"),
                    *customers.columns, *products.columns))


def fact_orders(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with the surrogate keys of both numbered dimensions.

    ``order_key`` numbers the rows by order date, order id, product number and
    product key. A line has one customer at most, so customers are looked up last
    and the passes that number the lines don't carry them. The order id's prefix is short
    enough that a bucket holds many orders, even where ids don't follow dates.
    """
    products = products.select("product_number", "product_key")
    lines = sales.join(products, sales["sales_prd_key"] == products["product_number"], "left").select(
        F.col("sales_order_date").alias("order_date"), F.col("sales_order_id").alias("order_id"), "sales_prd_key",
        "product_key", "sales_cst_id", F.col("sales_ship_date").alias("ship_date"),
        F.col("sales_due_date").alias("due_date"), F.col("sales_amount").alias("total_amount"),
        F.col("sales_qty").alias("order_qty"), F.col("sales_unit_price").alias("product_unit_price"))
    keyed = surrogate_key(
        lines, ["order_date", "order_id", "sales_prd_key", "product_key"], "order_key",
        buckets=[F.col("order_date"), F.substring("order_id", 1, 8)], large=True)
    # The copies of millions of customers are too many to broadcast, however small their file is.
    customers = customers.select("customer_id", "customer_key").hint("shuffle_hash")
    return with_customers(keyed, customers, "order_id").select(*FACT_COLUMNS)


class LazyTables(Mapping):
    """Tables built on first access, so a job only plans what it reads."""

    def __init__(self, names: list[str], build: Callable[[str], DataFrame]):
        self._names, self._build, self._done = names, build, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._done:
            self._done[name] = self._build(name)
        return self._done[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class Star:
    """The three gold tables over a set of silver tables, built on demand.

    ``gold`` may supply already materialized gold tables (for example those a
    warehouse published), which are then read instead of rebuilt.
    """

    def __init__(self, silver: Mapping[str, DataFrame],
                 gold: Mapping[str, DataFrame] | None = None):
        self.silver = silver
        self.gold = dict(gold or {})

    @cached_property
    def dim_customers(self) -> DataFrame:
        if "dim_customers" in self.gold:
            return self.gold["dim_customers"]
        s = self.silver
        return dim_customers(s["silver_customer_info"], s["silver_erp_loc_a101"],
                             s["silver_erp_cust_az12"])

    @cached_property
    def dim_products(self) -> DataFrame:
        if "dim_products" in self.gold:
            return self.gold["dim_products"]
        s = self.silver
        return dim_products(s["silver_product_info"], s["silver_erp_px_cat_g1v2"])

    @cached_property
    def fact_orders(self) -> DataFrame:
        if "fact_orders" in self.gold:
            return self.gold["fact_orders"]
        return fact_orders(self.silver["silver_sales_info"], self.dim_customers,
                           self.dim_products)

    def order_lines(self, *keys: str) -> DataFrame:
        """Order lines with customer and product attributes, joined once.

        Numbering a dimension takes a counting pass, so ``customer_key`` and
        ``product_key`` are there only if asked for. Without them a line's
        customer is told by ``customer_id`` and its product by
        ``product_number``; both are NULL where nothing matched.
        """
        if "fact_orders" in self.gold:
            return (self.fact_orders.join(self.dim_customers, "customer_key", "left")
                    .join(self.dim_products, "product_key", "left"))
        s = self.silver
        customers = self.dim_customers if "customer_key" in keys else customer_rows(
            s["silver_customer_info"], s["silver_erp_loc_a101"], s["silver_erp_cust_az12"])
        products = self.dim_products if "product_key" in keys else product_rows(
            s["silver_product_info"], s["silver_erp_px_cat_g1v2"])
        return order_lines(s["silver_sales_info"], customers, products)


def build_star(silver: Mapping[str, DataFrame]) -> Star:
    return Star(silver)


def star_from_source(spark: SparkSession, source_dir: "str | Star") -> Star:
    """The star schema as the daily refresh leaves it after the last sync.

    Reports accept either a folder of raw change tables, from which the star is
    derived, or a :class:`Star` that is used as it is (for example the tables
    a warehouse published).
    """
    if isinstance(source_dir, Star):
        return source_dir
    return Star(LazyTables(list(SPECS), lambda n: silver_from_source(spark, source_dir, n)))


def order_lines_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with customer and product attributes in one flat table, written anew.

    The line's own customer id and product number stay when no dimension row matches.
    """
    silver = star_from_source(spark, source_dir).silver
    customers = customer_rows(silver["silver_customer_info"], silver["silver_erp_loc_a101"],
                              silver["silver_erp_cust_az12"])
    products = product_rows(silver["silver_product_info"], silver["silver_erp_px_cat_g1v2"])
    lines = order_lines(silver["silver_sales_info"], customers, products)
    wide = lines.select(
        "order_id", F.col("sales_cst_id").alias("customer_id"),
        F.col("sales_prd_key").alias("product_number"), "product_id", "order_date", "ship_date",
        "due_date", "order_qty", "product_unit_price", "total_amount", "customer_fullname",
        "customer_marital_status", "customer_gender", "customer_country", "customer_birth_date",
        "product_name", "product_line", "product_cost", "product_category_name",
        "product_subcategory_name")
    return stage(spark, wide, "order-lines-wide")


def dim_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rebuilt from the silver tables."""
    return star_from_source(spark, source_dir).dim_customers


def dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension rebuilt from current product versions."""
    return star_from_source(spark, source_dir).dim_products


def fact_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line fact with surrogate keys, rebuilt with both dimensions."""
    return star_from_source(spark, source_dir).fact_orders
