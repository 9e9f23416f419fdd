SELECT user_id, count(*) AS messages, sum(len(regexp_extract_all(body, '[^\t-\r\x{85}\pZ]+')))::BIGINT AS words,
       min(sent_at) AS first_at, last(message_id ORDER BY sent_at NULLS FIRST, message_id) AS last_message_id,
       last(body ORDER BY sent_at NULLS FIRST, message_id) AS last_body
FROM messages
WHERE channel = 'support'
GROUP BY user_id
