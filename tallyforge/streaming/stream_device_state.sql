WITH commands AS (
    SELECT user_id, ts, request_id, regexp_extract_all(lower(command), '[a-z]+') AS said, unnest(said) AS device
    FROM assistant_requests
    WHERE app = 'home'
), actions AS (
    SELECT *,
           CASE WHEN device IN ('lights', 'robot') THEN NULL WHEN 'high' IN said THEN 'high'
                WHEN 'medium' IN said THEN 'medium' WHEN 'low' IN said THEN 'low' END AS level,
           CASE WHEN device = 'robot' THEN CASE WHEN list_has_any(said, ['clean', 'resume']) THEN true
                                                WHEN list_has_any(said, ['stop', 'pause']) THEN false END
                WHEN level IS NOT NULL OR 'on' IN said THEN true WHEN 'off' IN said THEN false END AS is_on
    FROM commands
    WHERE device IN ('lights', 'fan', 'ac', 'geyser', 'heater', 'robot')
), states AS (
    SELECT user_id, device, is_on, level, ts AS changed_at
    FROM actions
    WHERE is_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, device ORDER BY ts DESC, request_id DESC) = 1
)
SELECT *, 0.2::DOUBLE * count(*) FILTER (is_on) OVER (PARTITION BY user_id) AS home_energy FROM states
