"""Each job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from lakeshore.plans import analytics, gold, quality, silver
from lakeshore.plans.reference_sql import reference_sql

from helpers import assert_same

JOBS = {
    "silver_customer_info": silver.silver_customer_info,
    "silver_product_info": silver.silver_product_info,
    "silver_sales_info": silver.silver_sales_info,
    "silver_erp_cust_az12": silver.silver_erp_cust_az12,
    "silver_erp_loc_a101": silver.silver_erp_loc_a101,
    "silver_erp_px_cat_g1v2": silver.silver_erp_px_cat_g1v2,
    "dim_customers": gold.dim_customers_job,
    "dim_products": gold.dim_products_job,
    "fact_orders": gold.fact_orders_job,
    "order_lines_wide": gold.order_lines_wide,
}
JOBS.update({name: getattr(analytics, name) for name in [
    "revenue_by_country_category", "monthly_revenue_by_product_line", "customer_lifetime_value",
    "top_products_per_category", "shipping_lag_by_month", "customer_cohort_retention",
    "revenue_by_demographics", "repeat_purchase_by_country", "basket_pairs",
    "top_customers_by_lines", "daily_revenue_rolling", "stale_open_orders", "orphan_facts",
    "products_without_category", "duplicate_current_products", "customer_source_coverage",
    "erp_orphan_keys", "gender_source_conflicts", "sales_repair_audit",
    "sales_product_version_at_order_date", "product_margin_by_category"]})
JOBS.update({name: getattr(quality, name) for name in [
    "quality_not_null", "quality_unique", "quality_accepted_values", "quality_relationships",
    "quality_suite"]})


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, sf_mid, name):
    assert_same(JOBS[name](spark, sf_mid), reference_sql(name), sf_mid)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    assert_same(JOBS[name](spark, odd_dir), reference_sql(name), odd_dir)
