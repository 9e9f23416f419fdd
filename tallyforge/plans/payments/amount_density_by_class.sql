WITH amounts AS (
    SELECT DISTINCT payment_id, is_fraud, amount AS x FROM card_payments WHERE is_fraud IN (0, 1) AND isfinite(amount)
), shapes AS (
    SELECT is_fraud, min(x) AS lowest, max(x) - min(x) AS width, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth
    FROM amounts
    GROUP BY is_fraud
), bins AS (
    SELECT *, lowest + (bin + 0.5) * width / 30 AS midpoint FROM shapes, range(30) AS numbers (bin) WHERE width > 0
)
SELECT is_fraud, bin::INT AS bin, midpoint,
       count(*) FILTER (least(29, floor((x - lowest) * 30 / width)) = bin) AS payments,
       round(avg(exp(-0.5 * pow((x - midpoint) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))), 12) AS density
FROM bins JOIN amounts USING (is_fraud)
GROUP BY ALL
