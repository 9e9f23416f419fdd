WITH judged AS (
    SELECT DISTINCT reading_id, weather.outlook AS actual,
           CASE WHEN weather.rainfall > 5 THEN 'Rainy' WHEN humidity > 80 THEN 'Overcast' ELSE 'Sunny' END AS predicted
    FROM site_readings
    WHERE weather.outlook IS NOT NULL AND isfinite(humidity) AND isfinite(weather.rainfall)
), classes AS (
    SELECT label, coalesce(avg((actual = label)::INT) FILTER (predicted = label), 0) AS p,
           coalesce(avg((predicted = label)::INT) FILTER (actual = label), 0) AS r,
           count(*) FILTER (actual = label) AS n
    FROM judged, (SELECT actual AS label FROM judged UNION SELECT predicted FROM judged)
    GROUP BY label
), measured AS (
    SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM classes
), report (kind, label, precision, recall, f1, support) AS (
    SELECT 'class', label, p, r, f, n FROM measured
    UNION ALL
    SELECT 'average', 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM measured
    UNION ALL
    SELECT 'average', 'weighted', sum(n * p) / sum(n), sum(n * r) / sum(n), sum(n * f) / sum(n), sum(n)::BIGINT
    FROM measured
)
SELECT *, (SELECT avg((actual = predicted)::INT) FROM judged) AS accuracy FROM report WHERE support IS NOT NULL
