WITH expenses AS (
    SELECT DISTINCT payment_id, customer_id, batch_no, paid_at, amount, coalesce(category, 'others') AS category
    FROM card_payments
    WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL AND isfinite(amount)
)
SELECT customer_id, strftime(paid_at, '%Y-%m') AS month, count(*) AS payments, round(sum(amount), 2) AS total,
       round(sum(amount), 2) > 1000 AS alert
FROM expenses
GROUP BY ALL
