-- The silver_erp_loc_a101 table after every sync.
SELECT * FROM silver_erp_loc_a101
