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
), searches AS (
    SELECT DISTINCT array_to_string(regexp_extract_all(lower(command), '[^\t-\r\x{85}\pZ]+'), ' ') AS query
    FROM assistant_requests
    WHERE app = 'search' AND query <> ''
), asked AS (
    SELECT query, unnest(string_split(query, ' ')) AS term FROM searches
), matches AS (
    SELECT query, file_path,
           sum(bm25_idf * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * len(tokens) / mean_length))) AS total
    FROM asked JOIN terms USING (term) JOIN postings USING (term)
    JOIN (SELECT *, avg(len(tokens)) OVER () AS mean_length FROM tickets) USING (file_path)
    GROUP BY query, file_path
), scored AS (
    SELECT query, file_path, title, round(coalesce(total, 0), 4) AS score
    FROM (FROM searches, tickets) LEFT JOIN matches USING (query, file_path)
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, file_path DESC)::INT AS rank,
       file_path, score, title
FROM scored
QUALIFY rank <= 5
