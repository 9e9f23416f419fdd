WITH expenses AS (
    SELECT DISTINCT payment_id, customer_id, amount, coalesce(category, 'others') AS category
    FROM card_payments
    WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL AND isfinite(amount)
), customers AS (
    SELECT customer_id, round(sum(amount), 2) AS spent FROM expenses GROUP BY customer_id
)
SELECT customer_id, category, count(*) AS expenses, round(sum(amount), 2) AS total,
       100 * round(sum(amount), 2) / nullif(spent, 0) AS share_pct
FROM expenses JOIN customers USING (customer_id)
GROUP BY customer_id, category, spent
