WITH dictionary AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS code
    FROM (SELECT DISTINCT product_id FROM ratings WHERE product_id IS NOT NULL AND rated_epoch < 1704067200)
)
SELECT product_id, code IS NOT NULL AS seen, coalesce(code, 0) AS code_or_zero,
       coalesce(code, (SELECT count(*) // 2 FROM dictionary)) AS code_or_middle, coalesce(code, -1) AS code_or_minus_one
FROM (SELECT DISTINCT product_id FROM ratings WHERE product_id IS NOT NULL) LEFT JOIN dictionary USING (product_id)
