-- Revenue and buying customers by gender, marital status and age band.
WITH aged AS (
  SELECT *, CASE WHEN customer_birth_date IS NULL THEN NULL ELSE
              year(DATE '2024-04-01') - year(customer_birth_date)
              - CASE WHEN (month(customer_birth_date) > 4) OR (month(customer_birth_date) = 4 AND day(customer_birth_date) > 1)
                     THEN 1 ELSE 0 END END AS age
  FROM star)
SELECT customer_gender, customer_marital_status,
       CASE WHEN customer_birth_date IS NULL THEN 'unknown' WHEN age < 25 THEN 'under_25'
            WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54'
            WHEN age < 65 THEN '55_64' ELSE '65_plus' END AS age_band,
       CAST(sum(total_amount) AS BIGINT) AS revenue, count(DISTINCT customer_key) AS customers
FROM aged GROUP BY 1, 2, 3
