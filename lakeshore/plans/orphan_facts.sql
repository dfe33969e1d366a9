-- Fact rows whose customer or product lookup found nothing.
SELECT 'customer' AS reason, count(*) AS rows, count(DISTINCT order_id) AS distinct_orders
FROM fact_orders WHERE customer_key IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'product', count(*), count(DISTINCT order_id)
FROM fact_orders WHERE product_key IS NULL HAVING count(*) > 0
