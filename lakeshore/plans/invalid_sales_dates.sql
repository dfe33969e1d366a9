-- Sales date values that give no date, by column and reason.
WITH cells AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS v FROM sales_info WHERE _op IN ('I', 'U')
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM sales_info WHERE _op IN ('I', 'U')
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM sales_info WHERE _op IN ('I', 'U')),
reasons AS (
  SELECT column_name,
         CASE WHEN v IS NULL THEN 'null' WHEN v <= 0 THEN 'not_positive' WHEN v < 10000000 THEN 'short'
              WHEN v > 99999999 THEN 'long'
              WHEN try_strptime(CAST(v AS VARCHAR), '%Y%m%d') IS NULL THEN 'invalid' END AS reason
  FROM cells)
SELECT column_name, reason, count(*) AS rows FROM reasons WHERE reason IS NOT NULL GROUP BY 1, 2
