WITH stored AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), means AS (
    SELECT label, place, avg(x) AS x
    FROM (SELECT label, generate_subscripts(vector, 1) AS place, unnest(vector) AS x FROM stored)
    WHERE label IS NOT NULL
    GROUP BY ALL
), scored AS (
    SELECT query_label, vec_id, unnest(['dot', 'distance']) AS metric,
           round(unnest([list_dot_product(mean, vector), 1 - list_distance(mean, vector)]), 6) AS score
    FROM stored, (SELECT label AS query_label, list(x ORDER BY place) AS mean FROM means GROUP BY label)
)
SELECT query_label, metric,
       row_number() OVER (PARTITION BY query_label, metric ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= if(metric = 'dot', 3, 5)
