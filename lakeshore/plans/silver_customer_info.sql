-- The silver_customer_info table after every sync.
SELECT * FROM silver_customer_info
