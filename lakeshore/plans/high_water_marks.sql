-- The mark each load applies per table and sync, with loaded and skipped rows.
SELECT 'customer_info' AS table_name, r._sync_id AS sync_id, m.mark,
       count(*) FILTER (WHERE r._extracted_at > m.mark) AS loaded,
       count(*) FILTER (WHERE r._extracted_at <= m.mark) AS skipped
FROM customer_info r JOIN (SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM customer_info GROUP BY _sync_id)) m ON r._sync_id = m._sync_id
GROUP BY r._sync_id, m.mark
UNION ALL
SELECT 'product_info' AS table_name, r._sync_id AS sync_id, m.mark,
       count(*) FILTER (WHERE r._extracted_at > m.mark) AS loaded,
       count(*) FILTER (WHERE r._extracted_at <= m.mark) AS skipped
FROM product_info r JOIN (SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM product_info GROUP BY _sync_id)) m ON r._sync_id = m._sync_id
GROUP BY r._sync_id, m.mark
UNION ALL
SELECT 'sales_info' AS table_name, r._sync_id AS sync_id, m.mark,
       count(*) FILTER (WHERE r._extracted_at > m.mark) AS loaded,
       count(*) FILTER (WHERE r._extracted_at <= m.mark) AS skipped
FROM sales_info r JOIN (SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM sales_info GROUP BY _sync_id)) m ON r._sync_id = m._sync_id
GROUP BY r._sync_id, m.mark
UNION ALL
SELECT 'erp_cust_az12' AS table_name, r._sync_id AS sync_id, m.mark,
       count(*) FILTER (WHERE r._extracted_at > m.mark) AS loaded,
       count(*) FILTER (WHERE r._extracted_at <= m.mark) AS skipped
FROM erp_cust_az12 r JOIN (SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM erp_cust_az12 GROUP BY _sync_id)) m ON r._sync_id = m._sync_id
GROUP BY r._sync_id, m.mark
UNION ALL
SELECT 'erp_loc_a101' AS table_name, r._sync_id AS sync_id, m.mark,
       count(*) FILTER (WHERE r._extracted_at > m.mark) AS loaded,
       count(*) FILTER (WHERE r._extracted_at <= m.mark) AS skipped
FROM erp_loc_a101 r JOIN (SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM erp_loc_a101 GROUP BY _sync_id)) m ON r._sync_id = m._sync_id
GROUP BY r._sync_id, m.mark
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, r._sync_id AS sync_id, m.mark,
       count(*) FILTER (WHERE r._extracted_at > m.mark) AS loaded,
       count(*) FILTER (WHERE r._extracted_at <= m.mark) AS skipped
FROM erp_px_cat_g1v2 r JOIN (SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM erp_px_cat_g1v2 GROUP BY _sync_id)) m ON r._sync_id = m._sync_id
GROUP BY r._sync_id, m.mark
