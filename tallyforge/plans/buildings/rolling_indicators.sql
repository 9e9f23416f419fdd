WITH readings AS (
    SELECT DISTINCT reading_id, site_id, read_at, energy_consumption AS x
    FROM site_readings
    WHERE read_at IS NOT NULL AND isfinite(energy_consumption)
), windowed AS (
    SELECT *, lag(x) OVER series AS earlier, lead(x) OVER series AS later, sum(x) OVER series AS running_total,
           list(x) OVER (series ROWS 6 PRECEDING) AS recent
    FROM readings
    WINDOW series AS (PARTITION BY site_id ORDER BY read_at, reading_id)
)
SELECT reading_id, site_id, list_avg(recent) AS mean_7, coalesce(list_stddev_samp(recent), 0) AS volatility_7,
       coalesce(abs(x - earlier), 0) AS abs_diff,
       if(earlier IS NULL, 0, (x - earlier) / nullif(earlier, 0)) AS change_rate,
       CASE WHEN earlier IS NULL THEN later - x WHEN later IS NULL THEN x - earlier
            ELSE (later - earlier) / 2 END AS gradient,
       running_total
FROM windowed
