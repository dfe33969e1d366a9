-- The silver_erp_cust_az12 table after every sync.
SELECT * FROM silver_erp_cust_az12
