WITH expenses AS (
    SELECT DISTINCT payment_id, customer_id, batch_no, paid_at, amount, coalesce(category, 'others') AS category
    FROM card_payments
    WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL AND isfinite(amount)
), spending AS (
    SELECT customer_id, latest_batch, round(sum(amount) FILTER (batch_no = latest_batch), 2) AS latest_total,
           round(sum(amount), 2) AS total
    FROM (SELECT *, max(batch_no) OVER (PARTITION BY customer_id) AS latest_batch FROM expenses)
    GROUP BY customer_id, latest_batch
), incomes AS (
    SELECT DISTINCT customer_id, annual_income FROM bank_customers WHERE isfinite(annual_income)
)
SELECT customer_id, latest_batch, latest_total, latest_total > 1000 AS batch_alert, total,
       coalesce(annual_income, 50000) AS income,
       CASE WHEN total > income THEN 'over' WHEN total > 0.8 * income THEN 'near' ELSE 'within' END AS status
FROM spending LEFT JOIN incomes USING (customer_id)
