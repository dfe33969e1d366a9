-- The silver_erp_px_cat_g1v2 table after every sync.
SELECT * FROM silver_erp_px_cat_g1v2
