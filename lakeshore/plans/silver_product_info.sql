-- The silver_product_info table after every sync.
SELECT * FROM silver_product_info
