WITH named AS (
    SELECT * REPLACE (
        lower(regexp_replace(topic, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS topic,
        coalesce(citations, 0) AS citations
    )
    FROM paper_hits
), latest AS (
    SELECT * FROM named
    WHERE topic <> ''
    QUALIFY row_number() OVER (PARTITION BY topic, paper_id ORDER BY hit_id DESC) = 1
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY citations DESC, hit_id)::INT AS rank, paper_id, citations,
    title, summary, link, coalesce(list_aggregate(authors, 'string_agg', '; '), '') AS authors
FROM latest
QUALIFY rank <= 5
