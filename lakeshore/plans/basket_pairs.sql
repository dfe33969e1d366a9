-- The twenty product pairs found together in the most orders.
WITH items AS (
  SELECT DISTINCT order_id, product_key FROM fact_orders
  WHERE order_id IS NOT NULL AND product_key IS NOT NULL),
pairs AS (
  SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_key < b.product_key
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, orders
FROM pairs ORDER BY orders DESC, product_a, product_b LIMIT 20
