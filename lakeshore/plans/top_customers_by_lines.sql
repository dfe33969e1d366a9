-- The ten customers with the most order lines.
WITH per AS (
  SELECT customer_key, count(*) AS lines, CAST(sum(total_amount) AS BIGINT) AS revenue
  FROM fact_orders WHERE customer_key IS NOT NULL GROUP BY customer_key),
best AS (SELECT * FROM per ORDER BY lines DESC, customer_key LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY b.lines DESC, b.customer_key) AS INTEGER) AS rank,
       b.customer_key, c.customer_id, b.lines, b.revenue
FROM best b LEFT JOIN dim_customers c ON b.customer_key = c.customer_key
