-- The dim_products table after every sync.
SELECT * FROM dim_products
