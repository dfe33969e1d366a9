-- ERP rows whose customer key matches no CRM customer.
SELECT 'silver_erp_cust_az12' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_customer_info c WHERE c.cst_key = a.cst_id)) AS orphans
FROM silver_erp_cust_az12 a
UNION ALL
SELECT 'silver_erp_loc_a101', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM silver_customer_info c WHERE c.cst_key = l.cid))
FROM silver_erp_loc_a101 l
