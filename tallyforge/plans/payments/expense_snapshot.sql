WITH expenses AS (
    SELECT DISTINCT payment_id, customer_id, batch_no, paid_at, amount, coalesce(category, 'others') AS category
    FROM card_payments
    WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL AND isfinite(amount)
)
SELECT customer_id, strftime(paid_at, '%Y-%m') AS month,
       round(sum(if(category = 'groceries', amount, 0)), 2) AS groceries,
       round(sum(if(category = 'dining out', amount, 0)), 2) AS dining_out,
       round(sum(if(category = 'transportation', amount, 0)), 2) AS transportation,
       round(sum(if(category = 'utilities', amount, 0)), 2) AS utilities,
       round(sum(if(category = 'entertainment', amount, 0)), 2) AS entertainment,
       round(sum(if(category = 'shopping', amount, 0)), 2) AS shopping,
       round(sum(if(category = 'health', amount, 0)), 2) AS health,
       round(sum(if(category IN ('groceries', 'dining out', 'transportation', 'utilities',
                                 'entertainment', 'shopping', 'health'), 0, amount)), 2) AS others,
       round(sum(amount), 2) AS total
FROM expenses
GROUP BY ALL
