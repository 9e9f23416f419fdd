WITH export AS (
    SELECT DISTINCT customer_id, senior_citizen, tenure, monthly_charges AS monthly,
           try_cast(regexp_replace(total_charges, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS DOUBLE) AS total,
           list_transform(
               [gender, partner, dependents, phone_service, internet_service, online_security,
                tech_support, streaming_tv, contract, paperless_billing, payment_method],
               lambda cell: lower(regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
           ) AS texts
    FROM subscribers
), filled AS (
    SELECT * REPLACE (if(isfinite(monthly), monthly, NULL) AS monthly,
                      if(isfinite(total), total, avg(if(isfinite(total), total, NULL)) OVER ()) AS total)
    FROM export
), profiles AS (
    SELECT min(customer_id) AS customer_id, senior_citizen, tenure, monthly, total, texts FROM filled GROUP BY ALL
), cells AS (
    SELECT customer_id, unnest(texts) AS cell, generate_subscripts(texts, 1) AS place,
           unnest(['gender', 'partner', 'dependents', 'phone_service', 'internet_service', 'online_security',
                   'tech_support', 'streaming_tv', 'contract', 'paperless_billing', 'payment_method']) AS name
    FROM profiles
), indicators AS (
    SELECT customer_id, string_agg(name || '_' || cell, '|' ORDER BY place) AS indicators
    FROM (FROM cells QUALIFY cell > min(cell) OVER (PARTITION BY name))
    GROUP BY customer_id
)
SELECT customer_id, senior_citizen, tenure,
       if(monthly NOT BETWEEN 0 AND 3500, quantile_cont(monthly, 0.5) OVER (), monthly) AS monthly_charges,
       if(total NOT BETWEEN 0 AND 3500, quantile_cont(total, 0.5) OVER (), total) AS total_charges,
       coalesce(indicators.indicators, '') AS indicators
FROM profiles LEFT JOIN indicators USING (customer_id)
