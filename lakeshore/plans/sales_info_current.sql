-- Current sales line source state per order line, cancelled lines removed.
SELECT DISTINCT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, _cdc_lsn, _sync_id, _extracted_at
FROM (SELECT *, rank() OVER (PARTITION BY sls_ord_num, sls_prd_key ORDER BY _extracted_at DESC) AS rk
      FROM sales_info WHERE sls_ord_num IS NOT NULL)
WHERE rk = 1 AND _op <> 'D'
