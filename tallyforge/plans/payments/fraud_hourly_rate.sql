SELECT date_trunc('hour', paid_at) AS hour_start, count(*) AS payments, count(*) FILTER (is_fraud = 1) AS frauds,
       avg(is_fraud) AS fraud_rate
FROM (SELECT DISTINCT payment_id, paid_at, is_fraud FROM card_payments)
WHERE paid_at IS NOT NULL AND is_fraud IN (0, 1)
GROUP BY ALL
