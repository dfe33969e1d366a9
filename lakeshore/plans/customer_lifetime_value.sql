-- Orders, revenue, first and last order dates and average order value per customer.
SELECT customer_key, count(DISTINCT order_id) AS orders, CAST(sum(total_amount) AS BIGINT) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CASE WHEN count(DISTINCT order_id) > 0 THEN CAST(sum(total_amount) AS DOUBLE) / count(DISTINCT order_id) END AS avg_order_value
FROM fact_orders WHERE customer_key IS NOT NULL GROUP BY customer_key
