WITH requests AS (
    SELECT product_id, command, product.*, row_number() OVER (ORDER BY ts, request_id) AS turn
    FROM assistant_requests
    WHERE app = 'inventory' AND product_id IS NOT NULL
      AND (command IN ('patch', 'remove') OR command = 'put' AND product.product_name IS NOT NULL)
), standing_puts AS (
    SELECT product_id, max(turn) AS put_turn
    FROM requests
    WHERE command <> 'patch'
    GROUP BY product_id
    HAVING arg_max(command, turn) = 'put'
)
SELECT product_id, arg_max(product_name, turn) AS product_name, arg_max(category, turn) AS category,
       arg_max(quantity, turn) AS quantity, arg_max(price, turn) AS price, arg_max(stocked_on, turn) AS stocked_on
FROM requests JOIN standing_puts USING (product_id)
WHERE turn >= put_turn
GROUP BY product_id
