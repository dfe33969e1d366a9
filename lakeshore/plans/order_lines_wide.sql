-- Every order line with the attributes of its customer and current product versions.
SELECT s.sales_order_id AS order_id, s.sales_cst_id AS customer_id, s.sales_prd_key AS product_number,
       p.product_id, s.sales_order_date AS order_date, s.sales_ship_date AS ship_date,
       s.sales_due_date AS due_date, s.sales_qty AS order_qty, s.sales_unit_price AS product_unit_price,
       s.sales_amount AS total_amount, c.customer_fullname, c.customer_marital_status, c.customer_gender,
       c.customer_country, c.customer_birth_date, p.product_name, p.product_line, p.product_cost,
       p.product_category_name, p.product_subcategory_name
FROM silver_sales_info s
LEFT JOIN dim_customers c ON s.sales_cst_id = c.customer_id
LEFT JOIN dim_products p ON s.sales_prd_key = p.product_number
