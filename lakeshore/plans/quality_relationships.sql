-- Fact keys with no row in their dimension.
SELECT 'fact_orders' AS table_name, 'customer_key' AS column_name, CAST(x.customer_key AS BIGINT) AS value, count(*) AS occurrences FROM fact_orders x WHERE x.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers y WHERE y.customer_key = x.customer_key) GROUP BY x.customer_key
UNION ALL
SELECT 'fact_orders' AS table_name, 'product_key' AS column_name, CAST(x.product_key AS BIGINT) AS value, count(*) AS occurrences FROM fact_orders x WHERE x.product_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products y WHERE y.product_key = x.product_key) GROUP BY x.product_key
