"""Reports over the star schema as the daily refresh leaves it.

Each report is a function of ``(spark, source_dir)`` that builds the star from
the raw change tables and aggregates it. Grouped measures use map-side partial
aggregation; distinct counts are planned by Spark as a two-level aggregate, so
a customer with a large share of the lines (a house account) is spread over
many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.cleanse import whole_years_between
from lakeshore.operators.changes import latest_per_key, not_late
from lakeshore.plans.gold import star_from_source
from lakeshore.plans.schedule import TODAY
from lakeshore.plans.silver import SPECS, cleaned_rows
from lakeshore.sources.bronze import read_bronze


def month_of(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def revenue_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and lines by customer country and product category."""
    lines = star_from_source(spark, source_dir).order_lines()
    return (lines.groupBy("customer_country", "product_category_name")
            .agg(F.sum("total_amount").alias("revenue"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines")))


def monthly_revenue_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, quantity and lines by product line."""
    lines = star_from_source(spark, source_dir).order_lines()
    return (lines.groupBy(month_of("order_date").alias("month"), "product_line")
            .agg(F.sum("total_amount").alias("revenue"),
                 F.sum("order_qty").alias("quantity"),
                 F.count(F.lit(1)).alias("lines")))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer orders, revenue, first and last order dates, average order value."""
    lines = star_from_source(spark, source_dir).order_lines("customer_key").where(
        F.col("customer_key").isNotNull())
    per = lines.groupBy("customer_key").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return per.withColumn(
        "avg_order_value",
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")))


def top_products_per_category(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue within each category (NULL is a category)."""
    lines = star_from_source(spark, source_dir).order_lines("product_key")
    per_product = (lines.where(F.col("product_key").isNotNull())
                   .groupBy("product_key", "product_category_name", "product_name")
                   .agg(F.sum("total_amount").alias("revenue")))
    w = Window.partitionBy("product_category_name").orderBy(
        F.coalesce(F.col("revenue"), F.lit(0)).desc(), F.col("product_key").asc())
    return (per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("product_category_name", F.col("rank").cast("int"), "product_key",
                    "product_name", "revenue"))


def shipping_lag_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average and maximum days to ship, late and unshipped lines per order month."""
    lines = star_from_source(spark, source_dir).order_lines().where(F.col("order_date").isNotNull())
    lag = F.datediff("ship_date", "order_date")
    return (lines.groupBy(month_of("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("ship_date").alias("shipped"),
                 F.avg(lag).alias("avg_lag_days"),
                 F.max(lag).cast("int").alias("max_lag_days"),
                 F.count_if(F.col("ship_date") > F.col("due_date")).alias("late_lines"),
                 F.count_if(F.col("ship_date").isNull()).alias("unshipped")))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by first-order month and how many order again in later months."""
    lines = star_from_source(spark, source_dir).order_lines().where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = lines.select("customer_id", month_of("order_date").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(first, "customer_id")
              .groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size")


def age_band(birth: Column, today: dt.date = TODAY) -> Column:
    age = whole_years_between(birth, F.lit(today))
    return (F.when(birth.isNull(), "unknown").when(age < 25, "under_25")
            .when(age < 35, "25_34").when(age < 45, "35_44").when(age < 55, "45_54")
            .when(age < 65, "55_64").otherwise("65_plus"))


def revenue_by_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and buying customers by gender, marital status and age band."""
    lines = star_from_source(spark, source_dir).order_lines()
    return (lines.groupBy("customer_gender", "customer_marital_status",
                          age_band(F.col("customer_birth_date")).alias("age_band"))
            .agg(F.sum("total_amount").alias("revenue"),
                 F.count_distinct("customer_id").alias("customers")))


def repeat_purchase_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buying customers per country who placed more than one order."""
    lines = star_from_source(spark, source_dir).order_lines().where(
        F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
    per_customer = lines.groupBy("customer_country", "customer_id").agg(
        F.count_distinct("order_id").alias("_orders"))
    return (per_customer.groupBy("customer_country")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")))


def basket_pairs(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` pairs of products bought together in the most orders.

    Pairs are formed inside each order from its distinct products; an order
    holds a handful of lines, so the self-join on the order id is small per
    order. Pair counts are aggregated map-side before the final top-k.
    """
    lines = star_from_source(spark, source_dir).order_lines("product_key")
    items = (lines.where(F.col("order_id").isNotNull() & F.col("product_key").isNotNull())
             .select("order_id", "product_key").distinct())
    a, b = items.alias("a"), items.alias("b")
    pairs = (a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                    & (F.col("a.product_key") < F.col("b.product_key")))
             .groupBy(F.col("a.product_key").alias("product_a"),
                      F.col("b.product_key").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("orders")))
    best = pairs.orderBy(F.col("orders").desc(), "product_a", "product_b").limit(top)
    w = Window.orderBy(F.col("orders").desc(), "product_a", "product_b")
    return best.select(F.row_number().over(w).cast("int").alias("rank"),
                       "product_a", "product_b", "orders")


def top_customers_by_lines(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` customers by order lines, exposing house accounts and key skew."""
    lines = star_from_source(spark, source_dir).order_lines("customer_key")
    per = (lines.where(F.col("customer_key").isNotNull())
           .groupBy("customer_key", "customer_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue")))
    best = per.orderBy(F.col("lines").desc(), "customer_key").limit(top)
    w = Window.orderBy(F.col("lines").desc(), "customer_key")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "customer_key",
                       "customer_id", "lines", "revenue")


def daily_revenue_rolling(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Daily revenue with a trailing ``days``-day total.

    Each day's revenue is sent to itself and the following ``days - 1`` days
    and summed there, so the trailing total is a grouped sum rather than a
    window over the whole calendar in one task.
    """
    lines = star_from_source(spark, source_dir).order_lines().where(F.col("order_date").isNotNull())
    daily = lines.groupBy("order_date").agg(
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("revenue"))
    spread = daily.select(
        F.explode(F.sequence(F.col("order_date"), F.date_add("order_date", days - 1)))
        .alias("order_date"), F.col("revenue").alias("_r"))
    trailing = spread.groupBy("order_date").agg(F.sum("_r").alias("revenue_7d"))
    return daily.join(trailing, "order_date").select("order_date", "revenue", "revenue_7d")


def stale_open_orders(spark: SparkSession, source_dir: str, today: dt.date = TODAY
                      ) -> DataFrame:
    """Unshipped order lines past their due date, with days overdue."""
    sales = star_from_source(spark, source_dir).silver["silver_sales_info"]
    return (sales.where(F.col("sales_ship_date").isNull() & F.col("sales_due_date").isNotNull()
                        & (F.col("sales_due_date") < F.lit(today)))
            .select("sales_order_id", "sales_prd_key", "sales_cst_id", "sales_due_date",
                    F.datediff(F.lit(today), F.col("sales_due_date")).cast("int")
                    .alias("days_overdue")))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Exact lines and HyperLogLog++ distinct customers per order month."""
    lines = star_from_source(spark, source_dir).order_lines().where(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return (lines.groupBy(month_of("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("approx_customers")))


def order_amount_quantiles_by_country(spark: SparkSession, source_dir: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per country.

    ``percentile_approx`` keeps a bounded summary per group, so the rank error
    is at most ``orders / accuracy``.
    """
    lines = star_from_source(spark, source_dir).order_lines().where(F.col("order_id").isNotNull())
    orders = (lines.groupBy("customer_country", "order_id")
              .agg(F.sum("total_amount").alias("total"))
              .where(F.col("total").isNotNull()))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    per = orders.groupBy("customer_country").agg(F.count(F.lit(1)).alias("orders"),
                                                 q.alias("_q"))
    return per.select("customer_country", "orders",
                      *[F.col("_q")[i].cast("long").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def frequent_products_approx(spark: SparkSession, source_dir: str, support: float = 0.01
                             ) -> DataFrame:
    """Products holding at least ``support`` of all order lines.

    Per-product line counts are combined map-side, so only one small row per
    product and task crosses the shuffle; the counts are therefore exact, well
    within the error the report allows.
    """
    lines = star_from_source(spark, source_dir).order_lines("product_key").where(
        F.col("product_key").isNotNull())
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= total * F.lit(support))
            .select("product_key", F.col("_n").cast("double").alias("approx_lines")))


def orphan_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose customer or product lookup found nothing."""
    lines = star_from_source(spark, source_dir).order_lines()
    reasons = F.array(F.when(F.col("customer_id").isNull(), F.lit("customer")),
                      F.when(F.col("product_number").isNull(), F.lit("product")))
    return (lines.select(F.explode(reasons).alias("reason"), "order_id")
            .where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("order_id").alias("distinct_orders")))


def products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids of current products that match no category row."""
    star = star_from_source(spark, source_dir)
    cats = star.silver["silver_erp_px_cat_g1v2"].select(F.col("id").alias("_id"))
    dp = star.dim_products
    return (dp.join(cats, dp["category_id"] == cats["_id"], "left_anti")
            .groupBy("category_id").agg(F.count(F.lit(1)).alias("products")))


def duplicate_current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers held by more than one current version."""
    dp = star_from_source(spark, source_dir).dim_products
    return (dp.groupBy("product_number")
            .agg(F.count(F.lit(1)).alias("current_versions"),
                 F.sort_array(F.collect_list("product_id")).alias("product_ids"))
            .where(F.col("current_versions") >= 2))


def customer_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How CRM customers match ERP location and demographics records."""
    silver = star_from_source(spark, source_dir).silver
    c = silver["silver_customer_info"]
    loc = silver["silver_erp_loc_a101"].select(F.col("cid").alias("_lk"))
    demo = silver["silver_erp_cust_az12"].select(F.col("cst_id").alias("_dk"))
    flagged = (c.join(loc, c["cst_key"] == loc["_lk"], "left")
               .join(demo, c["cst_key"] == demo["_dk"], "left"))
    return (flagged.groupBy(F.col("_lk").isNotNull().alias("in_location"),
                            F.col("_dk").isNotNull().alias("in_demographics"))
            .agg(F.count(F.lit(1)).alias("customers")))


def erp_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics and location rows whose key matches no CRM customer."""
    silver = star_from_source(spark, source_dir).silver
    crm = silver["silver_customer_info"].select(F.col("cst_key").alias("_ck"))

    def orphans(df: DataFrame, key: str, name: str) -> DataFrame:
        flagged = df.join(crm.where(F.col("_ck").isNotNull()).distinct(),
                          df[key] == F.col("_ck"), "left")
        return flagged.agg(F.count(F.lit(1)).alias("rows"),
                           F.count_if(F.col("_ck").isNull()).alias("orphans")
                           ).select(F.lit(name).alias("table_name"), "rows", "orphans")

    return orphans(silver["silver_erp_cust_az12"], "cst_id", "silver_erp_cust_az12").unionByName(
        orphans(silver["silver_erp_loc_a101"], "cid", "silver_erp_loc_a101"))


def gender_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM gender against ERP gender for customers found in both systems."""
    silver = star_from_source(spark, source_dir).silver
    c = silver["silver_customer_info"]
    e = silver["silver_erp_cust_az12"].select(F.col("cst_id").alias("_ek"),
                                              F.col("gender").alias("erp_gender"))
    return (c.join(e, c["cst_key"] == e["_ek"])
            .groupBy(F.col("cst_gender").alias("crm_gender"), "erp_gender")
            .agg(F.count(F.lit(1)).alias("customers")))


def sales_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the sales load repaired line amounts and unit prices."""
    spec = SPECS["silver_sales_info"]
    bronze = not_late(read_bronze(spark, source_dir, spec.source))
    rows = cleaned_rows(bronze, spec, raw=("sls_sales", "sls_price"))
    payload = ["sales_amount", "sales_unit_price", "raw_sls_sales", "raw_sls_price"]
    kept = latest_per_key(rows, spec.keys, payload)
    amount = ~F.col("sales_amount").eqNullSafe(F.col("raw_sls_sales"))
    price = ~F.col("sales_unit_price").eqNullSafe(F.col("raw_sls_price").cast("double"))
    return (kept.groupBy(amount.alias("amount_repaired"), price.alias("price_repaired"))
            .agg(F.count(F.lit(1)).alias("rows")))


def sales_product_version_at_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line with the product version whose validity covers its order date.

    Versions of one product number are few, so the join is an equi-join on the
    product number with the date range as a residual condition.
    """
    silver = star_from_source(spark, source_dir).silver
    s = silver["silver_sales_info"]
    p = silver["silver_product_info"].where(F.col("prd_start_date").isNotNull()).select(
        F.col("prd_key").alias("_pn"), "prd_id", "cat_id", "prd_cost",
        F.col("prd_start_date").alias("_from"), F.col("prd_end_date").alias("_to"))
    cond = ((s["sales_prd_key"] == p["_pn"]) & (s["sales_order_date"] >= p["_from"])
            & (p["_to"].isNull() | (s["sales_order_date"] <= p["_to"])))
    return s.join(p, cond, "left").select(
        "sales_order_id", "sales_prd_key", "sales_order_date", "sales_qty", "sales_amount",
        "prd_id", "cat_id", "prd_cost")


def product_margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin by category, costing each line at the version valid on its order date."""
    lines = sales_product_version_at_order_date(spark, source_dir).where(
        F.col("prd_id").isNotNull() & F.col("sales_amount").isNotNull()
        & F.col("sales_qty").isNotNull())
    per = lines.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("revenue"),
        F.sum(F.col("prd_cost") * F.col("sales_qty")).alias("cost"))
    return per.select(
        "cat_id", "lines", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("margin"),
        F.when(F.col("revenue") != 0,
               (F.col("revenue") - F.col("cost")).cast("double") / F.col("revenue"))
        .alias("margin_ratio"))
