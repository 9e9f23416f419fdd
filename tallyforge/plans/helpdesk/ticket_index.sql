WITH ticket_files AS (
    SELECT file_path, try_cast(body AS JSON) AS ticket
    FROM source_files
    WHERE starts_with(file_path, 'tickets/') AND ends_with(lower(file_path), '.json')
      AND json_type(try_cast(body AS JSON)) = 'OBJECT'
), tickets AS (
    SELECT file_path, coalesce(ticket ->> 'title', '') AS title, count(*) OVER () AS n,
           regexp_extract_all(lower(concat_ws(' ', title, ticket ->> 'description')), '[^\t-\r\x{85}\pZ]+') AS tokens
    FROM ticket_files
), postings AS (
    SELECT file_path, n, term, count(*) AS tf FROM (SELECT *, unnest(tokens) AS term FROM tickets) GROUP BY ALL
), terms AS (
    SELECT term, count(*) AS df, sum(tf)::BIGINT AS occurrences, ln((n - df + 0.5) / (df + 0.5) + 1) AS bm25_idf,
           ln(n / (df + 1)) + 1 AS tfidf_idf
    FROM postings
    GROUP BY term, n
)
SELECT * FROM terms
