-- CRM gender against ERP gender for customers in both systems.
SELECT c.cst_gender AS crm_gender, a.gender AS erp_gender, count(*) AS customers
FROM silver_customer_info c JOIN silver_erp_cust_az12 a ON a.cst_id = c.cst_key
GROUP BY 1, 2
