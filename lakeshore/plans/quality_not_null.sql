-- The fifteen declared not-null checks.
SELECT 'silver_customer_info' AS table_name, 'cst_id' AS column_name, count(*) FILTER (WHERE cst_id IS NULL) AS failures FROM silver_customer_info
UNION ALL
SELECT 'silver_product_info' AS table_name, 'prd_id' AS column_name, count(*) FILTER (WHERE prd_id IS NULL) AS failures FROM silver_product_info
UNION ALL
SELECT 'silver_product_info' AS table_name, 'prd_cost' AS column_name, count(*) FILTER (WHERE prd_cost IS NULL) AS failures FROM silver_product_info
UNION ALL
SELECT 'silver_sales_info' AS table_name, 'sales_order_id' AS column_name, count(*) FILTER (WHERE sales_order_id IS NULL) AS failures FROM silver_sales_info
UNION ALL
SELECT 'silver_sales_info' AS table_name, 'sales_qty' AS column_name, count(*) FILTER (WHERE sales_qty IS NULL) AS failures FROM silver_sales_info
UNION ALL
SELECT 'silver_erp_cust_az12' AS table_name, 'cst_id' AS column_name, count(*) FILTER (WHERE cst_id IS NULL) AS failures FROM silver_erp_cust_az12
UNION ALL
SELECT 'silver_erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) FILTER (WHERE cid IS NULL) AS failures FROM silver_erp_loc_a101
UNION ALL
SELECT 'silver_erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM silver_erp_px_cat_g1v2
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, count(*) FILTER (WHERE customer_key IS NULL) AS failures FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_fullname' AS column_name, count(*) FILTER (WHERE customer_fullname IS NULL) AS failures FROM dim_customers
UNION ALL
SELECT 'dim_products' AS table_name, 'product_key' AS column_name, count(*) FILTER (WHERE product_key IS NULL) AS failures FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM dim_products
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_key' AS column_name, count(*) FILTER (WHERE order_key IS NULL) AS failures FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM fact_orders
