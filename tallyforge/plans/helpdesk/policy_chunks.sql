WITH pieces AS (
    SELECT file_path,
           [regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
            FOR piece IN string_split(replace(body, chr(10) || '##', chr(0) || '##'), chr(0))] AS texts
    FROM source_files
    WHERE starts_with(file_path, 'policies/')
), chunks AS (
    SELECT file_path, generate_subscripts(kept, 1)::INT AS chunk_no, unnest(kept) AS text
    FROM (SELECT file_path, [text FOR text IN texts IF text <> ''] AS kept FROM pieces)
)
SELECT * FROM chunks
