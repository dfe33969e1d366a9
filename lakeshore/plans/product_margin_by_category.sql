-- Gross margin per category at the product version valid on each order date.
WITH lines AS (
  SELECT s.sales_amount, s.sales_qty, p.prd_id, p.cat_id, p.prd_cost
  FROM silver_sales_info s
  JOIN silver_product_info p
    ON p.prd_key = s.sales_prd_key AND p.prd_start_date IS NOT NULL
   AND s.sales_order_date >= p.prd_start_date
   AND (p.prd_end_date IS NULL OR s.sales_order_date <= p.prd_end_date)
  WHERE s.sales_amount IS NOT NULL AND s.sales_qty IS NOT NULL)
SELECT cat_id, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS revenue,
       CAST(sum(prd_cost * sales_qty) AS BIGINT) AS cost,
       CAST(sum(sales_amount) - sum(prd_cost * sales_qty) AS BIGINT) AS margin,
       CASE WHEN sum(sales_amount) <> 0 THEN CAST(sum(sales_amount) - sum(prd_cost * sales_qty) AS DOUBLE) / sum(sales_amount) END AS margin_ratio
FROM lines GROUP BY cat_id
