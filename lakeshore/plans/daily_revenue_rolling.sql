-- Daily revenue and its trailing seven-day total.
WITH daily AS (
  SELECT order_date, CAST(sum(coalesce(total_amount, 0)) AS BIGINT) AS revenue
  FROM fact_orders WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT d.order_date, d.revenue,
       CAST((SELECT sum(e.revenue) FROM daily e
             WHERE e.order_date BETWEEN d.order_date - 6 AND d.order_date) AS BIGINT) AS revenue_7d
FROM daily d
