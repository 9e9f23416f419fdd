WITH emails AS (
    SELECT *, regexp_replace(triage_reply, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
           try_cast(regexp_replace(regexp_replace(trimmed, '^```(json)?', ''), '```$', '') AS JSON) AS answer,
           (json_type(answer) = 'OBJECT') IS TRUE AS parsed
    FROM messages
    WHERE channel = 'email' AND regexp_matches(body, '[^\t-\r\x{85}\pZ]')
)
SELECT message_id, row_number() OVER (ORDER BY sent_at NULLS LAST, message_id) AS history_id, user_id, parsed,
       coalesce(lower(regexp_replace(answer ->> 'priority', '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')),
                'low') AS priority,
       coalesce(lower(regexp_replace(answer ->> 'category', '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')),
                'general') AS category,
       if(parsed, coalesce(answer ->> 'reason', 'No reason provided'), 'Error') AS reason,
       if(parsed, coalesce(answer ->> 'reply', 'No reply generated'), 'Error') AS reply,
       if(parsed, coalesce(answer ->> 'followup', 'No follow-up generated'), 'Error') AS followup
FROM emails
