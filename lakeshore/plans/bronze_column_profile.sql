-- Rows, NULLs, blank text and distinct values of every raw column.
SELECT 'customer_info' AS table_name, u.column_name, count(*) AS rows,
       count(*) FILTER (WHERE u.v IS NULL) AS null_count,
       count(*) FILTER (WHERE u.is_text AND trim(u.v, ' ') = '') AS blank_count,
       count(DISTINCT u.v) AS distinct_count
FROM (SELECT * FROM (SELECT * FROM customer_info) t,
      LATERAL (VALUES ('cst_id', t.cst_id, true), ('cst_key', t.cst_key, true), ('cst_firstname', t.cst_firstname, true),
                      ('cst_lastname', t.cst_lastname, true), ('cst_marital_status', t.cst_marital_status, true),
                      ('cst_gndr', t.cst_gndr, true), ('cst_create_date', t.cst_create_date, true), ('_op', t._op, true),
                      ('_cdc_lsn', CAST(t._cdc_lsn AS VARCHAR), false), ('_sync_id', CAST(t._sync_id AS VARCHAR), false),
                      ('_extracted_at', CAST(epoch_us(t._extracted_at) AS VARCHAR), false)) AS u(column_name, v, is_text)) u
GROUP BY u.column_name
UNION ALL
SELECT 'product_info', u.column_name, count(*), count(*) FILTER (WHERE u.v IS NULL),
       count(*) FILTER (WHERE u.is_text AND trim(u.v, ' ') = ''), count(DISTINCT u.v)
FROM (SELECT * FROM product_info t,
      LATERAL (VALUES ('prd_id', CAST(t.prd_id AS VARCHAR), false), ('prd_key', t.prd_key, true), ('prd_nm', t.prd_nm, true),
                      ('prd_cost', CAST(t.prd_cost AS VARCHAR), false), ('prd_line', t.prd_line, true),
                      ('prd_start_dt', t.prd_start_dt, true), ('prd_end_dt', t.prd_end_dt, true), ('_op', t._op, true),
                      ('_cdc_lsn', CAST(t._cdc_lsn AS VARCHAR), false), ('_sync_id', CAST(t._sync_id AS VARCHAR), false),
                      ('_extracted_at', CAST(epoch_us(t._extracted_at) AS VARCHAR), false)) AS u(column_name, v, is_text)) u
GROUP BY u.column_name
UNION ALL
SELECT 'sales_info', u.column_name, count(*), count(*) FILTER (WHERE u.v IS NULL),
       count(*) FILTER (WHERE u.is_text AND trim(u.v, ' ') = ''), count(DISTINCT u.v)
FROM (SELECT * FROM sales_info t,
      LATERAL (VALUES ('sls_ord_num', t.sls_ord_num, true), ('sls_prd_key', t.sls_prd_key, true),
                      ('sls_cust_id', CAST(t.sls_cust_id AS VARCHAR), false), ('sls_order_dt', CAST(t.sls_order_dt AS VARCHAR), false),
                      ('sls_ship_dt', CAST(t.sls_ship_dt AS VARCHAR), false), ('sls_due_dt', CAST(t.sls_due_dt AS VARCHAR), false),
                      ('sls_sales', CAST(t.sls_sales AS VARCHAR), false), ('sls_quantity', CAST(t.sls_quantity AS VARCHAR), false),
                      ('sls_price', CAST(t.sls_price AS VARCHAR), false), ('_op', t._op, true),
                      ('_cdc_lsn', CAST(t._cdc_lsn AS VARCHAR), false), ('_sync_id', CAST(t._sync_id AS VARCHAR), false),
                      ('_extracted_at', CAST(epoch_us(t._extracted_at) AS VARCHAR), false)) AS u(column_name, v, is_text)) u
GROUP BY u.column_name
UNION ALL
SELECT 'erp_cust_az12', u.column_name, count(*), count(*) FILTER (WHERE u.v IS NULL),
       count(*) FILTER (WHERE u.is_text AND trim(u.v, ' ') = ''), count(DISTINCT u.v)
FROM (SELECT * FROM erp_cust_az12 t,
      LATERAL (VALUES ('cid', t.cid, true), ('bdate', t.bdate, true), ('gen', t.gen, true), ('_op', t._op, true),
                      ('_cdc_lsn', CAST(t._cdc_lsn AS VARCHAR), false), ('_sync_id', CAST(t._sync_id AS VARCHAR), false),
                      ('_extracted_at', CAST(epoch_us(t._extracted_at) AS VARCHAR), false)) AS u(column_name, v, is_text)) u
GROUP BY u.column_name
UNION ALL
SELECT 'erp_loc_a101', u.column_name, count(*), count(*) FILTER (WHERE u.v IS NULL),
       count(*) FILTER (WHERE u.is_text AND trim(u.v, ' ') = ''), count(DISTINCT u.v)
FROM (SELECT * FROM erp_loc_a101 t,
      LATERAL (VALUES ('cid', t.cid, true), ('cntry', t.cntry, true), ('_op', t._op, true),
                      ('_cdc_lsn', CAST(t._cdc_lsn AS VARCHAR), false), ('_sync_id', CAST(t._sync_id AS VARCHAR), false),
                      ('_extracted_at', CAST(epoch_us(t._extracted_at) AS VARCHAR), false)) AS u(column_name, v, is_text)) u
GROUP BY u.column_name
UNION ALL
SELECT 'erp_px_cat_g1v2', u.column_name, count(*), count(*) FILTER (WHERE u.v IS NULL),
       count(*) FILTER (WHERE u.is_text AND trim(u.v, ' ') = ''), count(DISTINCT u.v)
FROM (SELECT * FROM erp_px_cat_g1v2 t,
      LATERAL (VALUES ('id', t.id, true), ('cat', t.cat, true), ('subcat', t.subcat, true), ('maintenance', t.maintenance, true),
                      ('_op', t._op, true), ('_cdc_lsn', CAST(t._cdc_lsn AS VARCHAR), false),
                      ('_sync_id', CAST(t._sync_id AS VARCHAR), false),
                      ('_extracted_at', CAST(epoch_us(t._extracted_at) AS VARCHAR), false)) AS u(column_name, v, is_text)) u
GROUP BY u.column_name
