WITH insured AS (
    SELECT DISTINCT patient_id, age, if(isfinite(charges), charges, NULL) AS charges,
           coalesce(lower(regexp_replace(smoker, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')), 'unknown') AS smoker
    FROM patients
), filled AS (
    SELECT smoker, coalesce(age, quantile_cont(age, 0.5) OVER ()) AS age,
           coalesce(charges, quantile_cont(charges, 0.5) OVER ()) AS charges
    FROM insured
)
SELECT CASE WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45'
            WHEN age <= 55 THEN '46-55' ELSE '56-70' END AS age_band,
       smoker, count(*) AS patients, avg(charges) AS mean_charges
FROM filled
WHERE age > 17 AND age <= 70
GROUP BY ALL
