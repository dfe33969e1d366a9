-- Category ids of current products with no category row.
SELECT category_id, count(*) AS products
FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_erp_px_cat_g1v2 g WHERE g.id = p.category_id)
GROUP BY category_id
