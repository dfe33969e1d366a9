-- Customers per first-order month and how many are active in each later month.
WITH active AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM fact_orders WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_key, min(month) AS cohort_month FROM active GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(*) AS active_customers, s.cohort_size
FROM active a JOIN firsts f USING (customer_key) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, month_offset, s.cohort_size
