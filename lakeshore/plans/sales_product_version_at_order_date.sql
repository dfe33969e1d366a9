-- Each sales line with the product version covering its order date.
SELECT s.sales_order_id, s.sales_prd_key, s.sales_order_date, s.sales_qty, s.sales_amount,
       p.prd_id, p.cat_id, p.prd_cost
FROM silver_sales_info s
LEFT JOIN silver_product_info p
  ON p.prd_key = s.sales_prd_key AND p.prd_start_date IS NOT NULL
 AND s.sales_order_date >= p.prd_start_date
 AND (p.prd_end_date IS NULL OR s.sales_order_date <= p.prd_end_date)
