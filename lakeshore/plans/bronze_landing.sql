-- Rows and operations landed per table and UTC extraction date.
SELECT 'customer_info' AS table_name, CAST(timezone('UTC', _extracted_at) AS DATE) AS extracted_date,
       count(*) AS rows, count(*) FILTER (WHERE _op = 'I') AS inserts,
       count(*) FILTER (WHERE _op = 'U') AS updates, count(*) FILTER (WHERE _op = 'D') AS deletes
FROM customer_info GROUP BY 2
UNION ALL
SELECT 'product_info' AS table_name, CAST(timezone('UTC', _extracted_at) AS DATE) AS extracted_date,
       count(*) AS rows, count(*) FILTER (WHERE _op = 'I') AS inserts,
       count(*) FILTER (WHERE _op = 'U') AS updates, count(*) FILTER (WHERE _op = 'D') AS deletes
FROM product_info GROUP BY 2
UNION ALL
SELECT 'sales_info' AS table_name, CAST(timezone('UTC', _extracted_at) AS DATE) AS extracted_date,
       count(*) AS rows, count(*) FILTER (WHERE _op = 'I') AS inserts,
       count(*) FILTER (WHERE _op = 'U') AS updates, count(*) FILTER (WHERE _op = 'D') AS deletes
FROM sales_info GROUP BY 2
UNION ALL
SELECT 'erp_cust_az12' AS table_name, CAST(timezone('UTC', _extracted_at) AS DATE) AS extracted_date,
       count(*) AS rows, count(*) FILTER (WHERE _op = 'I') AS inserts,
       count(*) FILTER (WHERE _op = 'U') AS updates, count(*) FILTER (WHERE _op = 'D') AS deletes
FROM erp_cust_az12 GROUP BY 2
UNION ALL
SELECT 'erp_loc_a101' AS table_name, CAST(timezone('UTC', _extracted_at) AS DATE) AS extracted_date,
       count(*) AS rows, count(*) FILTER (WHERE _op = 'I') AS inserts,
       count(*) FILTER (WHERE _op = 'U') AS updates, count(*) FILTER (WHERE _op = 'D') AS deletes
FROM erp_loc_a101 GROUP BY 2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, CAST(timezone('UTC', _extracted_at) AS DATE) AS extracted_date,
       count(*) AS rows, count(*) FILTER (WHERE _op = 'I') AS inserts,
       count(*) FILTER (WHERE _op = 'U') AS updates, count(*) FILTER (WHERE _op = 'D') AS deletes
FROM erp_px_cat_g1v2 GROUP BY 2
