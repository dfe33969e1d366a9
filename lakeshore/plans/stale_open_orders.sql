-- Unshipped lines past their due date.
SELECT sales_order_id, sales_prd_key, sales_cst_id, sales_due_date,
       CAST(DATE '2024-04-01' - sales_due_date AS INTEGER) AS days_overdue
FROM silver_sales_info
WHERE sales_ship_date IS NULL AND sales_due_date IS NOT NULL AND sales_due_date < DATE '2024-04-01'
