SELECT message_id, polarity, sent_at, regexp_replace(body, '[^\x00-\xFF]', '?', 'g') AS body FROM messages
