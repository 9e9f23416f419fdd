WITH emails AS (
    SELECT message_id,
           [word FOR word IN regexp_extract_all(lower(body), '[\pL\pN_]{2,}')
            IF word NOT IN ('and', 'at', 'for', 'in', 'is', 'of', 'on', 'the', 'to')] AS tokens
    FROM messages
    WHERE channel = 'email'
), placed AS (
    SELECT message_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM emails
), counts AS (
    SELECT message_id, term, count(*)::INT AS tf
    FROM (
        SELECT message_id, word AS term FROM placed
        UNION ALL
        SELECT message_id, word || ' ' || lead(word) OVER (PARTITION BY message_id ORDER BY place) FROM placed
    )
    WHERE term IS NOT NULL
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM emails)) / (1 + count(*))) + 1 AS idf
    FROM counts
    GROUP BY term
    ORDER BY sum(tf) DESC, term
    LIMIT 5000
)
SELECT message_id, term, tf, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY message_id)) AS weight
FROM counts JOIN vocabulary USING (term)
