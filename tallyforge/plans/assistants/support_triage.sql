WITH support AS (
    SELECT *, regexp_extract_all(body, '[^\t-\r\x{85}\pZ]+') AS tokens FROM messages WHERE channel = 'support'
)
SELECT message_id, len(tokens)::INT AS words,
       regexp_matches(lower(body), 'offer|win|cash|prize|lottery|fraud|free') AS fraud,
       regexp_matches(lower(body), 'bank|account|number|pan|card|aadar|ssn|password|pin') AS sensitive,
       fraud OR sensitive AS escalate,
       list_has_any(tokens, ['urgent', 'quick']) AS urgent,
       list_has_any(tokens, ['inquiry', 'help']) AS inquiry,
       list_has_any(tokens, ['bug', 'fix', 'technical']) AS technical,
       len([word FOR word, place IN tokens IF word = 'bad' OR word = 'not' AND tokens[place + 1] = 'good']) > 0 AS negative
FROM support
