-- Reference definitions of the silver and gold tables over the raw change
-- tables, written for DuckDB. Each query's reference SQL is this list of
-- common table expressions followed by its own SELECT.
marks_customer_info AS (
  SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM customer_info GROUP BY _sync_id)),
marks_product_info AS (
  SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM product_info GROUP BY _sync_id)),
marks_sales_info AS (
  SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM sales_info GROUP BY _sync_id)),
marks_erp_cust_az12 AS (
  SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM erp_cust_az12 GROUP BY _sync_id)),
marks_erp_loc_a101 AS (
  SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM erp_loc_a101 GROUP BY _sync_id)),
marks_erp_px_cat_g1v2 AS (
  SELECT _sync_id, coalesce(max(m) OVER (ORDER BY _sync_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                            TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark
  FROM (SELECT _sync_id, max(_extracted_at) AS m FROM erp_px_cat_g1v2 GROUP BY _sync_id)),
-- customers
cust_rows AS (
  SELECT CASE WHEN regexp_full_match(trim(c.cst_id, ' '), '[0-9]+') THEN TRY_CAST(trim(c.cst_id, ' ') AS BIGINT) END AS cst_id,
         c.cst_key,
         trim(c.cst_firstname, ' ') AS cst_firstname,
         trim(c.cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(c.cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(c.cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gender,
         CASE WHEN regexp_full_match(c.cst_create_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
              THEN CAST(try_strptime(substr(c.cst_create_date, 1, 10), '%Y-%m-%d') AS DATE) END AS cst_create_date,
         c.cst_id AS raw_id, c._op, c._extracted_at,
         greatest(0, CAST(ceil((c._sync_id - 70001) / 2.0) AS INTEGER)) AS run
  FROM customer_info c JOIN marks_customer_info m ON c._sync_id = m._sync_id
  WHERE c._extracted_at > m.mark AND c.cst_id IS NOT NULL AND c.cst_id <> ''),
cust_live AS (
  SELECT * FROM (
    SELECT *, max(CASE WHEN _op = 'D' THEN _extracted_at END) OVER (PARTITION BY cst_id) AS last_d FROM cust_rows)
  WHERE _op <> 'D' AND (last_d IS NULL OR _extracted_at > last_d)),
silver_customer_info AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gender, cst_create_date,
         _extracted_at, TIMESTAMPTZ '2024-01-01 06:00:00+00' + to_days(last_run) AS dwh_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
                                     _extracted_at DESC, raw_id ASC) AS rn,
               max(run) OVER (PARTITION BY cst_id) AS last_run
        FROM cust_live)
  WHERE rn = 1),
-- products
prd_rows AS (
  SELECT p.prd_id, replace(substr(p.prd_key, 1, 5), '-', '_') AS cat_id,
         substr(p.prd_key, 7) AS prd_key, p.prd_nm AS prd_name, coalesce(p.prd_cost, 0) AS prd_cost,
         CASE upper(trim(p.prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CASE WHEN regexp_full_match(p.prd_start_dt, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
              THEN CAST(try_strptime(substr(p.prd_start_dt, 1, 10), '%Y-%m-%d') AS DATE) END AS prd_start_date,
         p.prd_key AS raw_key, p._op, p._extracted_at,
         greatest(0, CAST(ceil((p._sync_id - 70001) / 2.0) AS INTEGER)) AS run
  FROM product_info p JOIN marks_product_info m ON p._sync_id = m._sync_id
  WHERE p._extracted_at > m.mark AND p.prd_id IS NOT NULL),
prd_current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY prd_id ORDER BY _extracted_at DESC, (_op = 'D') DESC) AS rn,
           max(run) OVER (PARTITION BY prd_id) AS last_run
    FROM prd_rows)
  WHERE rn = 1 AND _op <> 'D'),
silver_product_info AS (
  SELECT prd_id, cat_id, prd_key, prd_name, prd_cost, prd_line, prd_start_date,
         CAST(lead(prd_start_date) OVER (PARTITION BY raw_key ORDER BY prd_id) - INTERVAL 1 DAY AS DATE) AS prd_end_date,
         _extracted_at, TIMESTAMPTZ '2024-01-01 06:00:00+00' + to_days(last_run) AS dwh_create_date
  FROM prd_current),
-- sales
sls_rows AS (
  SELECT s.sls_ord_num AS sales_order_id, s.sls_prd_key AS sales_prd_key, s.sls_cust_id AS sales_cst_id,
         CASE WHEN s.sls_order_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(s.sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sales_order_date,
         CASE WHEN s.sls_ship_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(s.sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sales_ship_date,
         CASE WHEN s.sls_due_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(s.sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sales_due_date,
         CASE WHEN s.sls_sales IS NULL OR s.sls_sales <= 0 OR coalesce(s.sls_sales <> s.sls_quantity * s.sls_price, false)
              THEN s.sls_quantity * abs(s.sls_price) ELSE s.sls_sales END AS sales_amount,
         s.sls_quantity AS sales_qty,
         CASE WHEN s.sls_price IS NULL OR s.sls_price <= 0
              THEN CAST(s.sls_sales AS DOUBLE) / CAST(nullif(s.sls_quantity, 0) AS DOUBLE)
              ELSE CAST(s.sls_price AS DOUBLE) END AS sales_unit_price,
         s._op, s._extracted_at,
         greatest(0, CAST(ceil((s._sync_id - 70001) / 2.0) AS INTEGER)) AS run
  FROM sales_info s JOIN marks_sales_info m ON s._sync_id = m._sync_id
  WHERE s._extracted_at > m.mark AND s.sls_ord_num IS NOT NULL),
silver_sales_info AS (
  SELECT sales_order_id, sales_prd_key, sales_cst_id, sales_order_date, sales_ship_date, sales_due_date,
         sales_amount, sales_qty, sales_unit_price, _extracted_at,
         TIMESTAMPTZ '2024-01-01 06:00:00+00' + to_days(last_run) AS dwh_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY sales_order_id, sales_prd_key
                                     ORDER BY _extracted_at DESC, (_op = 'D') DESC) AS rn,
               max(run) OVER (PARTITION BY sales_order_id, sales_prd_key) AS last_run
        FROM sls_rows)
  WHERE rn = 1 AND _op <> 'D'),
-- ERP demographics
az_rows AS (
  SELECT CASE WHEN starts_with(a.cid, 'NAS') THEN substr(a.cid, 4) ELSE a.cid END AS cst_id,
         CASE WHEN CAST(try_strptime(substr(a.bdate, 1, 10), '%Y-%m-%d') AS DATE) < DATE '2024-04-01'
                   AND regexp_full_match(a.bdate, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
              THEN CAST(try_strptime(substr(a.bdate, 1, 10), '%Y-%m-%d') AS DATE) END AS birth_date,
         CASE WHEN lower(trim(a.gen, ' ')) IN ('f', 'female') THEN 'Female'
              WHEN lower(trim(a.gen, ' ')) IN ('m', 'male') THEN 'Male' ELSE 'n/a' END AS gender,
         a.cid AS raw_id, a._op, a._extracted_at,
         greatest(0, CAST(ceil((a._sync_id - 70002) / 2.0) AS INTEGER)) AS run
  FROM erp_cust_az12 a JOIN marks_erp_cust_az12 m ON a._sync_id = m._sync_id
  WHERE a._extracted_at > m.mark AND a.cid IS NOT NULL),
silver_erp_cust_az12 AS (
  SELECT cst_id, birth_date, gender, _extracted_at,
         TIMESTAMPTZ '2024-01-01 06:00:00+00' + to_days(last_run) AS dwh_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY _extracted_at DESC, (_op = 'D') DESC, raw_id ASC) AS rn,
               max(run) OVER (PARTITION BY cst_id) AS last_run
        FROM az_rows)
  WHERE rn = 1 AND _op <> 'D'),
-- ERP locations
loc_rows AS (
  SELECT replace(l.cid, '-', '') AS cid,
         CASE WHEN trim(l.cntry, ' ') IS NULL OR trim(l.cntry, ' ') = '' THEN 'n/a'
              WHEN trim(l.cntry, ' ') = 'DE' THEN 'Germany'
              WHEN trim(l.cntry, ' ') IN ('US', 'USA') THEN 'United States'
              ELSE trim(l.cntry, ' ') END AS cntry,
         l.cid AS raw_id, l._op, l._extracted_at,
         greatest(0, CAST(ceil((l._sync_id - 70002) / 2.0) AS INTEGER)) AS run
  FROM erp_loc_a101 l JOIN marks_erp_loc_a101 m ON l._sync_id = m._sync_id
  WHERE l._extracted_at > m.mark AND l.cid IS NOT NULL),
silver_erp_loc_a101 AS (
  SELECT cid, cntry, _extracted_at, TIMESTAMPTZ '2024-01-01 06:00:00+00' + to_days(last_run) AS dwh_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY _extracted_at DESC, (_op = 'D') DESC, raw_id ASC) AS rn,
               max(run) OVER (PARTITION BY cid) AS last_run
        FROM loc_rows)
  WHERE rn = 1 AND _op <> 'D'),
-- ERP categories
cat_rows AS (
  SELECT g.id, g.cat, g.subcat, g.maintenance, g._op, g._extracted_at,
         greatest(0, CAST(ceil((g._sync_id - 70002) / 2.0) AS INTEGER)) AS run
  FROM erp_px_cat_g1v2 g JOIN marks_erp_px_cat_g1v2 m ON g._sync_id = m._sync_id
  WHERE g._extracted_at > m.mark AND g.id IS NOT NULL),
silver_erp_px_cat_g1v2 AS (
  SELECT id, cat, subcat, maintenance, _extracted_at,
         TIMESTAMPTZ '2024-01-01 06:00:00+00' + to_days(last_run) AS dwh_create_date
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, (_op = 'D') DESC) AS rn,
               max(run) OVER (PARTITION BY id) AS last_run
        FROM cat_rows)
  WHERE rn = 1 AND _op <> 'D'),
-- gold
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY c.cst_id ASC NULLS FIRST) AS BIGINT) AS customer_key,
         c.cst_id AS customer_id, c.cst_key AS customer_number,
         c.cst_firstname AS customer_firstname, c.cst_lastname AS customer_lastname,
         c.cst_firstname || ' ' || c.cst_lastname AS customer_fullname,
         c.cst_marital_status AS customer_marital_status, c.cst_gender AS customer_gender,
         l.cntry AS customer_country, a.birth_date AS customer_birth_date,
         c.cst_create_date AS customer_created_on
  FROM silver_customer_info c
  LEFT JOIN silver_erp_loc_a101 l ON c.cst_key = l.cid
  LEFT JOIN silver_erp_cust_az12 a ON c.cst_key = a.cst_id),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY p.prd_start_date ASC NULLS FIRST, p.prd_id ASC NULLS FIRST) AS BIGINT) AS product_key,
         p.prd_id AS product_id, p.prd_name AS product_name, p.prd_key AS product_number,
         p.prd_cost AS product_cost, p.prd_line AS product_line, p.cat_id AS category_id,
         g.cat AS product_category_name, g.subcat AS product_subcategory_name,
         g.maintenance AS product_maintenance, p.prd_start_date AS product_start_date
  FROM silver_product_info p
  LEFT JOIN silver_erp_px_cat_g1v2 g ON p.cat_id = g.id
  WHERE p.prd_end_date IS NULL),
fact_orders AS (
  SELECT CAST(row_number() OVER (ORDER BY s.sales_order_date ASC NULLS FIRST, s.sales_order_id ASC NULLS FIRST,
                                 s.sales_prd_key ASC NULLS FIRST, p.product_key ASC NULLS FIRST) AS BIGINT) AS order_key,
         s.sales_order_id AS order_id, c.customer_key, p.product_key,
         s.sales_order_date AS order_date, s.sales_ship_date AS ship_date, s.sales_due_date AS due_date,
         s.sales_amount AS total_amount, s.sales_qty AS order_qty, s.sales_unit_price AS product_unit_price
  FROM silver_sales_info s
  LEFT JOIN dim_products p ON s.sales_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sales_cst_id = c.customer_id),
star AS (
  SELECT f.*, c.customer_id, c.customer_country, c.customer_gender, c.customer_marital_status,
         c.customer_birth_date, p.product_line, p.product_category_name, p.product_name
  FROM fact_orders f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key)
