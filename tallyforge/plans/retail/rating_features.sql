WITH kept AS (
    SELECT DISTINCT *, (rating >= 4)::INT AS liked
    FROM ratings
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(rating)
), described AS (
    SELECT *, avg(rating) OVER by_user AS user_avg, count(*) OVER by_user AS user_count,
           avg(liked) OVER by_user AS user_liked_rate,
           avg(rating) OVER by_product AS product_avg, count(*) OVER by_product AS product_count
    FROM kept
    WINDOW by_user AS (PARTITION BY user_id), by_product AS (PARTITION BY product_id)
), numbered AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY product_count, product_id, user_id, rating, rated_epoch NULLS FIRST) AS row_no
    FROM described
)
SELECT row_no, user_id, product_id, rating, liked, user_avg, user_count, user_liked_rate, product_avg, product_count,
       product_id[:3] AS brand,
       greatest(0, ceil(4 * (row_no - 1) / nullif(n - 1, 0)) - 1)::INT AS popularity_quartile,
       CASE WHEN product_avg <= 0 THEN NULL WHEN product_avg <= 2.5 THEN 'Low' WHEN product_avg <= 3.5 THEN 'Medium'
            WHEN product_avg <= 4.5 THEN 'High' WHEN product_avg <= 5.1 THEN 'Premium' END AS rating_band,
       CASE WHEN user_count <= 2 THEN 'Rare' WHEN user_count <= 5 THEN 'Occasional'
            WHEN user_count <= 20 THEN 'Regular' WHEN user_count <= 10000 THEN 'Frequent' END AS frequency_band
FROM numbered
