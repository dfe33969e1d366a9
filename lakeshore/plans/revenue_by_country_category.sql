-- Revenue, distinct orders and lines per customer country and product category.
SELECT customer_country, product_category_name, CAST(sum(total_amount) AS BIGINT) AS revenue,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM star GROUP BY customer_country, product_category_name
