-- How often the sales load repaired amounts and unit prices.
WITH kept AS (
  SELECT r.*, s.sls_sales, s.sls_price FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_order_id, sales_prd_key
                                 ORDER BY _extracted_at DESC, (_op = 'D') DESC) AS rn
    FROM sls_rows) r
  JOIN sales_info s ON s.sls_ord_num = r.sales_order_id AND s.sls_prd_key IS NOT DISTINCT FROM r.sales_prd_key
                   AND s._extracted_at = r._extracted_at
  WHERE r.rn = 1 AND r._op <> 'D'),
one AS (SELECT DISTINCT sales_order_id, sales_prd_key, sales_amount, sales_unit_price, sls_sales, sls_price FROM kept)
SELECT sales_amount IS DISTINCT FROM sls_sales AS amount_repaired,
       sales_unit_price IS DISTINCT FROM CAST(sls_price AS DOUBLE) AS price_repaired, count(*) AS rows
FROM one GROUP BY 1, 2
