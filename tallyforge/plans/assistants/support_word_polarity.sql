WITH tokens AS (
    SELECT message_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT message_id, regexp_extract_all(body, '[^\t-\r\x{85}\pZ]+') AS parts
        FROM messages
        WHERE channel = 'support'
    )
), entries AS (
    SELECT message_id,
        CASE
            WHEN token = 'not' AND lead(token) OVER along = 'good' THEN 'not good'
            WHEN token = 'good' AND lag(token) OVER along = 'not' THEN 'not good'
            ELSE token
        END AS word
    FROM tokens
    WINDOW along AS (PARTITION BY message_id ORDER BY place)
)
SELECT word, count(DISTINCT message_id) AS messages, if(word IN ('bad', 'not good'), 'negative', 'positive') AS polarity
FROM entries
GROUP BY word
