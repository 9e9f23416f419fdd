WITH readings AS (
    SELECT DISTINCT reading_id, site_id, read_at, energy_consumption AS x
    FROM site_readings
    WHERE read_at IS NOT NULL AND isfinite(energy_consumption)
), padded AS (
    SELECT read_at, x FROM readings
    UNION ALL
    SELECT unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR)), NULL
), periods AS (
    SELECT x, unnest(['hour', 'weekday', 'month', 'season']) AS grain,
           unnest([hour(read_at)::VARCHAR, dayname(read_at), month(read_at)::VARCHAR,
                   ['Winter', 'Spring', 'Summer', 'Fall'][month(read_at) % 12 // 3 + 1]]) AS period
    FROM padded
)
SELECT grain, period, count(x) AS readings, avg(x) AS mean_energy FROM periods GROUP BY ALL
