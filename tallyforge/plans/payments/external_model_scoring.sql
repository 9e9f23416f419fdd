WITH payments AS (
    SELECT DISTINCT payment_id, amount, v1, v2, v3, v4, v5, v6,
           CASE WHEN len([x FOR x IN [amount, v1, v2, v3, v4, v5, v6] IF isfinite(x)]) < 7 THEN 'invalid'
                WHEN amount <= 0 THEN 'failed' ELSE 'scored' END AS status
    FROM card_payments
), scored AS (
    SELECT payment_id, status, CASE WHEN status = 'scored' THEN
        1 / (1 + exp(9 - 0.5 * ln(amount) - 1.9 * v1 + 1.5 * v2 - 1.1 * v3 + 0.7 * v4 - 0.3 * v5 - 0.1 * v6))
    END AS probability
    FROM payments
)
SELECT *, (probability >= 0.5)::INT AS predicted FROM scored
