WITH inventory AS (
    SELECT product_id, product.*
    FROM assistant_requests
    WHERE app = 'inventory' AND command = 'put' AND product_id IS NOT NULL AND product.product_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, request_id DESC) = 1
)
SELECT coalesce(category, 'Unknown') AS category, count(*) AS products, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * price) FILTER (isfinite(price)), 0) AS stock_value,
       count(*) FILTER (quantity < 50 AND isfinite(price) AND price < 500) AS low_stock,
       count(*) FILTER (stocked_on > DATE '2023-05-01') AS recent
FROM inventory
GROUP BY ALL
