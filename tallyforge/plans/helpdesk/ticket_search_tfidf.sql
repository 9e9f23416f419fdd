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
), ticket_vectors AS (
    SELECT file_path, term, tf * tfidf_idf / sqrt(sum(pow(tf * tfidf_idf, 2)) OVER (PARTITION BY file_path)) AS y
    FROM postings JOIN terms USING (term)
), query_vectors AS (
    SELECT query, term, tf * tfidf_idf / sqrt(sum(pow(tf * tfidf_idf, 2)) OVER (PARTITION BY query)) AS x
    FROM (SELECT query, term, count(*) AS tf FROM asked GROUP BY ALL) JOIN terms USING (term)
), matches AS (
    SELECT query, file_path, sum(x * y) AS total FROM query_vectors JOIN ticket_vectors USING (term) GROUP BY ALL
), compared AS (
    SELECT query, file_path, coalesce(total, 0) AS dot,
           (query IN (SELECT query FROM query_vectors))::INT + (len(tokens) > 0)::INT AS squares
    FROM (FROM searches, tickets) LEFT JOIN matches USING (query, file_path)
), scored AS (
    SELECT query, file_path, unnest(['cosine', 'euclidean']) AS method,
           round(unnest([dot, -sqrt(greatest(squares - 2 * dot, 0))]), 4) AS score
    FROM compared
)
SELECT query, method, row_number() OVER (PARTITION BY query, method ORDER BY score DESC, file_path DESC)::INT AS rank,
       file_path, score
FROM scored
QUALIFY rank <= 5
