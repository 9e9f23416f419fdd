SELECT product_id, product.*
FROM assistant_requests
WHERE app = 'inventory' AND command = 'put' AND product_id IS NOT NULL AND product.product_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, request_id DESC) = 1
