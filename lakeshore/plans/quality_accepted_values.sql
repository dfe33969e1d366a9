-- Values outside the declared accepted lists.
SELECT 'silver_customer_info' AS table_name, 'cst_gender' AS column_name, cst_gender AS value, count(*) AS occurrences FROM silver_customer_info WHERE cst_gender IS NOT NULL AND cst_gender NOT IN ('Male', 'Female', 'n/a') GROUP BY cst_gender
UNION ALL
SELECT 'silver_customer_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value, count(*) AS occurrences FROM silver_customer_info WHERE cst_marital_status IS NOT NULL AND cst_marital_status NOT IN ('Married', 'Single', 'n/a') GROUP BY cst_marital_status
