WITH requests AS (
    SELECT DISTINCT request_id, app, coalesce(command, '') AS text FROM assistant_requests
), schedules AS (
    SELECT *, [name FOR name IN ['meeting', 'email', 'reports'] IF contains(lower(text), name)][1] AS topic
    FROM requests
    WHERE app = 'schedule'
), insights AS (
    SELECT *, split_part(text, ':', 1) AS head,
           if(contains(text, ':'), text[strpos(text, ':') + 1:], 'No insights provided') AS rest
    FROM requests
    WHERE app = 'insight'
)
SELECT request_id, app, topic IS NOT NULL AS accepted, topic, 'scheduled ' || topic AS detail FROM schedules
UNION ALL
SELECT request_id, app, true, regexp_replace(head, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'),
       regexp_replace(rest, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
FROM insights
