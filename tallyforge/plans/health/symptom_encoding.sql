WITH cases AS (
    SELECT DISTINCT patient_id, list_value(*COLUMNS('symptom_')) AS slots FROM patients
), cells AS (
    SELECT patient_id, generate_subscripts(slots, 1) AS slot,
           regexp_replace(unnest(slots), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS symptom
    FROM cases
), vocabulary AS (
    SELECT DISTINCT symptom, dense_rank() OVER (ORDER BY symptom) AS code
    FROM cells
    WHERE lower(symptom) NOT IN ('', 'none', 'nan')
)
SELECT patient_id, count(code)::INT AS symptoms, string_agg(coalesce(code, 0), ',' ORDER BY slot) AS slot_codes,
       array_to_string(
           list_resize(coalesce(list(code ORDER BY slot) FILTER (code IS NOT NULL), [])[:5], 17, 0), ','
       ) AS scoring_codes
FROM cells LEFT JOIN vocabulary USING (symptom)
GROUP BY patient_id
