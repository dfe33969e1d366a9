-- Current customer source state: latest row per raw id, deleted ids removed.
SELECT DISTINCT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       _cdc_lsn, _sync_id, _extracted_at
FROM (SELECT *, rank() OVER (PARTITION BY cst_id ORDER BY _extracted_at DESC) AS rk FROM customer_info
      WHERE cst_id IS NOT NULL)
WHERE rk = 1 AND _op <> 'D'
