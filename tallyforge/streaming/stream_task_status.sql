WITH reports AS (
    SELECT task_id, command, ts, command IN ('completed', 'failed') AS ends, row_number() OVER in_order AS turn,
           max(if(command = 'start', ts, NULL)) OVER in_order AS last_start
    FROM assistant_requests
    WHERE app = 'tasks' AND task_id IS NOT NULL AND command IN ('start', 'running', 'completed', 'failed')
    WINDOW in_order AS (PARTITION BY task_id ORDER BY ts, request_id)
)
SELECT task_id, last(if(command = 'start', 'started_running', command) ORDER BY turn) AS status,
       max(last_start) AS started_at, max(ts) FILTER (ends) AS ended_at,
       last(date_diff('microsecond', last_start, ts) / 1e6 ORDER BY turn) FILTER (ends) AS seconds
FROM reports
GROUP BY task_id
