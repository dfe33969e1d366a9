-- The fact_orders table after every sync.
SELECT * FROM fact_orders
