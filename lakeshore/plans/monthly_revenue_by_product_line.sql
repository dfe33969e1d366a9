-- Revenue, quantity and lines per order month and product line.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_line,
       CAST(sum(total_amount) AS BIGINT) AS revenue, CAST(sum(order_qty) AS BIGINT) AS quantity,
       count(*) AS lines
FROM star GROUP BY 1, 2
