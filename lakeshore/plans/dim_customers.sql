-- The dim_customers table after every sync.
SELECT * FROM dim_customers
