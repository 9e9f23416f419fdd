WITH unlinked AS (
    SELECT message_id, regexp_replace(body, '(http|www)[^\t-\r\x{85}\pZ]+', '', 'g') AS text
    FROM messages
    WHERE channel = 'post'
), letters AS (
    SELECT message_id,
           regexp_replace(regexp_replace(text, '@[\pL\pN_]+', '', 'g'), '[^A-Za-z\t-\r\x{85}\pZ]', '', 'g') AS text
    FROM unlinked
), cleaned AS (
    SELECT message_id,
           [if(word IN ('feels', 'seems', 'thanks'), word[:-2], word)
            FOR word IN regexp_extract_all(lower(text), '[^\t-\r\x{85}\pZ]+')
            IF length(word) >= 3 AND word NOT IN ('all', 'and', 'for', 'just', 'not', 'that', 'the', 'was')] AS kept
    FROM letters
)
SELECT message_id, coalesce(array_to_string(kept, ' '), '') AS clean_text, len(kept)::INT AS words FROM cleaned
