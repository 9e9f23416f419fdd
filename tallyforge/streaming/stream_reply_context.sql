SELECT message_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY message_id) AS turn,
       coalesce(string_agg(body, chr(10)) OVER earlier, '') AS context,
       coalesce(sum(len(regexp_extract_all(body, '[^\t-\r\x{85}\pZ]+'))) OVER earlier, 0)::BIGINT AS context_words,
       max(message_id) OVER earlier AS previous_id
FROM messages
WHERE channel = 'support'
WINDOW earlier AS (PARTITION BY user_id ORDER BY message_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
