-- Buyers and repeat buyers per customer country.
WITH per AS (
  SELECT customer_country, customer_key, count(DISTINCT order_id) AS n
  FROM star WHERE customer_key IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2)
SELECT customer_country, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM per GROUP BY customer_country
