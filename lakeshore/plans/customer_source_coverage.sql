-- How CRM customers match ERP location and demographics rows.
SELECT l.cid IS NOT NULL AS in_location, a.cst_id IS NOT NULL AS in_demographics, count(*) AS customers
FROM silver_customer_info c
LEFT JOIN silver_erp_loc_a101 l ON l.cid = c.cst_key
LEFT JOIN silver_erp_cust_az12 a ON a.cst_id = c.cst_key
GROUP BY 1, 2
