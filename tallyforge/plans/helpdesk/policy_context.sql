WITH pieces AS (
    SELECT file_path,
           [regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
            FOR piece IN string_split(replace(body, chr(10) || '##', chr(0) || '##'), chr(0))] AS texts
    FROM source_files
    WHERE starts_with(file_path, 'policies/')
), chunks AS (
    SELECT file_path, generate_subscripts(kept, 1)::INT AS chunk_no, unnest(kept) AS text
    FROM (SELECT file_path, [text FOR text IN texts IF text <> ''] AS kept FROM pieces)
), emails AS (
    SELECT message_id, body FROM messages WHERE channel = 'email'
), chunk_terms AS (
    SELECT file_path, chunk_no, term, count(*) AS tf
    FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[^\t-\r\x{85}\pZ]+')) AS term FROM chunks)
    GROUP BY ALL
), email_terms AS (
    SELECT message_id, term, count(*) AS tf
    FROM (SELECT message_id, unnest(regexp_extract_all(lower(body), '[^\t-\r\x{85}\pZ]+')) AS term FROM emails)
    GROUP BY ALL
), terms AS (
    SELECT term, ln((SELECT count(*) FROM chunks) / (count(*) + 1)) + 1 AS idf FROM chunk_terms GROUP BY term
), chunk_vectors AS (
    SELECT *, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY file_path, chunk_no)) AS y
    FROM chunk_terms JOIN terms USING (term)
), email_vectors AS (
    SELECT *, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY message_id)) AS x
    FROM email_terms JOIN terms USING (term)
), matches AS (
    SELECT message_id, file_path, chunk_no, round(sum(x * y), 6) AS dot
    FROM email_vectors JOIN chunk_vectors USING (term)
    GROUP BY ALL
), compared AS (
    SELECT message_id, file_path, chunk_no, text, coalesce(dot, 0) AS similarity
    FROM (FROM emails, chunks) LEFT JOIN matches USING (message_id, file_path, chunk_no)
)
SELECT message_id, max(similarity) AS best_score,
       array_to_string(list(text ORDER BY similarity DESC, file_path, chunk_no)[:2], chr(10) || chr(10)) AS context
FROM compared
GROUP BY message_id
