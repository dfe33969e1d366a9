-- All 25 declared checks with failures and pass flags.
WITH checks AS (
SELECT 'silver_customer_info' AS table_name, 'cst_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE cst_id IS NULL) AS failures FROM silver_customer_info
UNION ALL
SELECT 'silver_product_info' AS table_name, 'prd_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE prd_id IS NULL) AS failures FROM silver_product_info
UNION ALL
SELECT 'silver_product_info' AS table_name, 'prd_cost' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE prd_cost IS NULL) AS failures FROM silver_product_info
UNION ALL
SELECT 'silver_sales_info' AS table_name, 'sales_order_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE sales_order_id IS NULL) AS failures FROM silver_sales_info
UNION ALL
SELECT 'silver_sales_info' AS table_name, 'sales_qty' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE sales_qty IS NULL) AS failures FROM silver_sales_info
UNION ALL
SELECT 'silver_erp_cust_az12' AS table_name, 'cst_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE cst_id IS NULL) AS failures FROM silver_erp_cust_az12
UNION ALL
SELECT 'silver_erp_loc_a101' AS table_name, 'cid' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE cid IS NULL) AS failures FROM silver_erp_loc_a101
UNION ALL
SELECT 'silver_erp_px_cat_g1v2' AS table_name, 'id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM silver_erp_px_cat_g1v2
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE customer_key IS NULL) AS failures FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_fullname' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE customer_fullname IS NULL) AS failures FROM dim_customers
UNION ALL
SELECT 'dim_products' AS table_name, 'product_key' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE product_key IS NULL) AS failures FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE product_id IS NULL) AS failures FROM dim_products
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_key' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE order_key IS NULL) AS failures FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS failures FROM fact_orders
UNION ALL
SELECT 'silver_customer_info', 'cst_id', 'unique', (SELECT count(*) FROM (SELECT cst_id FROM silver_customer_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1))
UNION ALL
SELECT 'silver_erp_px_cat_g1v2', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM silver_erp_px_cat_g1v2 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL
SELECT 'dim_customers', 'customer_key', 'unique', (SELECT count(*) FROM (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1))
UNION ALL
SELECT 'dim_customers', 'customer_id', 'unique', (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
UNION ALL
SELECT 'dim_products', 'product_key', 'unique', (SELECT count(*) FROM (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1))
UNION ALL
SELECT 'fact_orders', 'order_key', 'unique', (SELECT count(*) FROM (SELECT order_key FROM fact_orders WHERE order_key IS NOT NULL GROUP BY order_key HAVING count(*) > 1))
UNION ALL
SELECT 'silver_customer_info', 'cst_gender', 'accepted_values', (SELECT count(DISTINCT cst_gender) FROM silver_customer_info WHERE cst_gender IS NOT NULL AND cst_gender NOT IN ('Male', 'Female', 'n/a'))
UNION ALL
SELECT 'silver_customer_info', 'cst_marital_status', 'accepted_values', (SELECT count(DISTINCT cst_marital_status) FROM silver_customer_info WHERE cst_marital_status IS NOT NULL AND cst_marital_status NOT IN ('Married', 'Single', 'n/a'))
UNION ALL
SELECT 'fact_orders', 'customer_key', 'relationships', (SELECT count(*) FROM fact_orders x WHERE x.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers y WHERE y.customer_key = x.customer_key))
UNION ALL
SELECT 'fact_orders', 'product_key', 'relationships', (SELECT count(*) FROM fact_orders x WHERE x.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products y WHERE y.product_key = x.product_key)))
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM checks
