WITH amounts AS (
    SELECT DISTINCT payment_id, is_fraud, amount FROM card_payments WHERE is_fraud IS NOT NULL AND isfinite(amount)
), quartiles AS (
    SELECT is_fraud, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
           quantile_cont(amount, 0.75) AS q3
    FROM amounts
    GROUP BY is_fraud
), fenced AS (
    SELECT *, amount BETWEEN round(q1 - 1.5 * (q3 - q1), 6) AND round(q3 + 1.5 * (q3 - q1), 6) AS inside
    FROM amounts JOIN quartiles USING (is_fraud)
)
SELECT is_fraud, count(*) AS payments, q1, median, q3, min(amount) FILTER (inside) AS low_whisker,
       max(amount) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
