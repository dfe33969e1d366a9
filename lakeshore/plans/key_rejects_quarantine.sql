-- Rows each silver load drops for a missing key, by table and reason.
SELECT 'customer_info' AS table_name, 'null' AS reason, count(*) AS rows FROM customer_info WHERE cst_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'product_info' AS table_name, 'null' AS reason, count(*) AS rows FROM product_info WHERE prd_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'sales_info' AS table_name, 'null' AS reason, count(*) AS rows FROM sales_info WHERE sls_ord_num IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'null' AS reason, count(*) AS rows FROM erp_cust_az12 WHERE cid IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'null' AS reason, count(*) AS rows FROM erp_loc_a101 WHERE cid IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'null' AS reason, count(*) AS rows FROM erp_px_cat_g1v2 WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'customer_info', 'empty', count(*) FROM customer_info WHERE cst_id = '' HAVING count(*) > 0
