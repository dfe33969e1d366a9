-- Raw customer ids that don't parse or that collapse onto another raw id.
WITH per AS (
  SELECT cst_id AS raw_id,
         CASE WHEN regexp_full_match(trim(cst_id, ' '), '[0-9]+') THEN TRY_CAST(trim(cst_id, ' ') AS BIGINT) END AS parsed_id,
         count(*) AS rows
  FROM customer_info WHERE cst_id IS NOT NULL AND cst_id <> '' GROUP BY cst_id)
SELECT raw_id, parsed_id, rows FROM per p
WHERE parsed_id IS NULL OR (SELECT count(*) FROM per q WHERE q.parsed_id = p.parsed_id) > 1
