-- Five best-selling products by revenue within each product category.
WITH per AS (
  SELECT f.product_key, CAST(sum(f.total_amount) AS BIGINT) AS revenue
  FROM fact_orders f WHERE f.product_key IS NOT NULL GROUP BY f.product_key),
ranked AS (
  SELECT p.product_category_name, CAST(row_number() OVER (PARTITION BY p.product_category_name
           ORDER BY coalesce(per.revenue, 0) DESC, per.product_key ASC) AS INTEGER) AS rank,
         per.product_key, p.product_name, per.revenue
  FROM per LEFT JOIN dim_products p ON per.product_key = p.product_key)
SELECT * FROM ranked WHERE rank <= 5
