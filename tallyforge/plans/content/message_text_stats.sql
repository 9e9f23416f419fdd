WITH split AS (
    SELECT *, regexp_extract_all(body, '[^\t-\r\x{85}\pZ]+') AS tokens FROM messages
), counted AS (
    SELECT message_id, word, count(*) AS times, min(place) AS place
    FROM (SELECT message_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM split)
    GROUP BY ALL
), notable AS (
    SELECT message_id, first(word ORDER BY length(word) DESC, place) AS longest_word,
           first(word ORDER BY times DESC, place) AS commonest_word
    FROM counted
    GROUP BY message_id
)
SELECT message_id, len(tokens)::INT AS words, len(string_split(body, chr(10)))::INT AS lines, longest_word,
       commonest_word, body[:60] AS excerpt, nullif(regexp_extract(body, 'https?://([A-Za-z0-9.-]*)', 1), '') AS link_host,
       CASE WHEN regexp_full_match(sender, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}') THEN 'email'
            WHEN regexp_full_match(sender, '[+][0-9]{1,3}-[0-9]{3}-[0-9]{3}-[0-9]{4}') THEN 'phone'
            ELSE 'other' END AS sender_kind,
       regexp_replace(sender, '[^0-9]', '', 'g') AS sender_digits
FROM split LEFT JOIN notable USING (message_id)
