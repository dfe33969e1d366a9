-- Product numbers with more than one current version.
SELECT product_number, count(*) AS current_versions, list_sort(list(product_id)) AS product_ids
FROM dim_products GROUP BY product_number HAVING count(*) >= 2
