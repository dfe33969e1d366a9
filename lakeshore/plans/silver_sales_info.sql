-- The silver_sales_info table after every sync.
SELECT * FROM silver_sales_info
