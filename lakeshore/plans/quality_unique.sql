-- Values occurring more than once in the declared unique columns.
SELECT 'silver_customer_info' AS table_name, 'cst_id' AS column_name, CAST(cst_id AS VARCHAR) AS value, count(*) AS occurrences FROM silver_customer_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1
UNION ALL
SELECT 'silver_erp_px_cat_g1v2' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM silver_erp_px_cat_g1v2 WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name, CAST(customer_key AS VARCHAR) AS value, count(*) AS occurrences FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, count(*) AS occurrences FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products' AS table_name, 'product_key' AS column_name, CAST(product_key AS VARCHAR) AS value, count(*) AS occurrences FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_key' AS column_name, CAST(order_key AS VARCHAR) AS value, count(*) AS occurrences FROM fact_orders WHERE order_key IS NOT NULL GROUP BY order_key HAVING count(*) > 1
