WITH expenses AS (
    SELECT DISTINCT payment_id, customer_id, batch_no, paid_at, amount, coalesce(category, 'others') AS category
    FROM card_payments
    WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL AND isfinite(amount)
), favourites AS (
    SELECT customer_id, category AS top_category, round(sum(amount), 2) AS top_total
    FROM expenses
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, count(*) AS expenses, round(sum(amount), 2) AS total, greatest(max(amount), 0) AS largest,
       top_category, 100 * top_total / nullif(round(sum(amount), 2), 0) AS top_category_pct,
       round(sum(if(dayofweek(paid_at) = 0, amount, 0)), 2) AS sunday_total
FROM expenses JOIN favourites USING (customer_id)
GROUP BY customer_id, top_category, top_total
