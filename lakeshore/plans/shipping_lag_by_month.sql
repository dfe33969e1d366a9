-- Shipping performance per order month.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       count(ship_date) AS shipped, avg(ship_date - order_date) AS avg_lag_days,
       CAST(max(ship_date - order_date) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE ship_date > due_date) AS late_lines,
       count(*) FILTER (WHERE ship_date IS NULL) AS unshipped
FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1
