WITH amounts AS (
    SELECT DISTINCT payment_id, amount AS x FROM card_payments WHERE isfinite(amount)
), shape AS (
    SELECT min(x) AS lowest, max(x) - min(x) AS width, stddev_samp(x) * pow(count(*), -0.2) AS bandwidth FROM amounts
), bins AS (
    SELECT *, lowest + (bin + 0.5) * width / 30 AS midpoint FROM shape, range(30) AS numbers (bin) WHERE width > 0
)
SELECT bin::INT AS bin, midpoint, count(*) FILTER (least(29, floor((x - lowest) * 30 / width)) = bin) AS payments,
       round(avg(exp(-0.5 * pow((x - midpoint) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))), 12) AS density
FROM bins, amounts
GROUP BY ALL
