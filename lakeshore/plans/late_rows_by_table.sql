-- Late change rows of all tables with the distance to their mark.
SELECT 'customer_info' AS table_name, s._sync_id AS sync_id, CAST(s.cst_id AS VARCHAR) AS source_key,
       CAST(NULL AS VARCHAR) AS source_subkey, s._op AS op, s._extracted_at AS extracted_at,
       m.mark, epoch_us(m.mark) - epoch_us(s._extracted_at) AS micros_before_mark
FROM customer_info s JOIN marks_customer_info m ON s._sync_id = m._sync_id WHERE s._extracted_at <= m.mark
UNION ALL
SELECT 'product_info' AS table_name, s._sync_id AS sync_id, CAST(s.prd_id AS VARCHAR) AS source_key,
       CAST(NULL AS VARCHAR) AS source_subkey, s._op AS op, s._extracted_at AS extracted_at,
       m.mark, epoch_us(m.mark) - epoch_us(s._extracted_at) AS micros_before_mark
FROM product_info s JOIN marks_product_info m ON s._sync_id = m._sync_id WHERE s._extracted_at <= m.mark
UNION ALL
SELECT 'sales_info' AS table_name, s._sync_id AS sync_id, CAST(s.sls_ord_num AS VARCHAR) AS source_key,
       s.sls_prd_key AS source_subkey, s._op AS op, s._extracted_at AS extracted_at,
       m.mark, epoch_us(m.mark) - epoch_us(s._extracted_at) AS micros_before_mark
FROM sales_info s JOIN marks_sales_info m ON s._sync_id = m._sync_id WHERE s._extracted_at <= m.mark
UNION ALL
SELECT 'erp_cust_az12' AS table_name, s._sync_id AS sync_id, CAST(s.cid AS VARCHAR) AS source_key,
       CAST(NULL AS VARCHAR) AS source_subkey, s._op AS op, s._extracted_at AS extracted_at,
       m.mark, epoch_us(m.mark) - epoch_us(s._extracted_at) AS micros_before_mark
FROM erp_cust_az12 s JOIN marks_erp_cust_az12 m ON s._sync_id = m._sync_id WHERE s._extracted_at <= m.mark
UNION ALL
SELECT 'erp_loc_a101' AS table_name, s._sync_id AS sync_id, CAST(s.cid AS VARCHAR) AS source_key,
       CAST(NULL AS VARCHAR) AS source_subkey, s._op AS op, s._extracted_at AS extracted_at,
       m.mark, epoch_us(m.mark) - epoch_us(s._extracted_at) AS micros_before_mark
FROM erp_loc_a101 s JOIN marks_erp_loc_a101 m ON s._sync_id = m._sync_id WHERE s._extracted_at <= m.mark
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, s._sync_id AS sync_id, CAST(s.id AS VARCHAR) AS source_key,
       CAST(NULL AS VARCHAR) AS source_subkey, s._op AS op, s._extracted_at AS extracted_at,
       m.mark, epoch_us(m.mark) - epoch_us(s._extracted_at) AS micros_before_mark
FROM erp_px_cat_g1v2 s JOIN marks_erp_px_cat_g1v2 m ON s._sync_id = m._sync_id WHERE s._extracted_at <= m.mark
