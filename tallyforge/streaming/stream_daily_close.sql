WITH expenses AS (
    SELECT DISTINCT payment_id, customer_id, batch_no, paid_at, paid_at::DATE AS day, amount
    FROM card_payments
    WHERE customer_id IS NOT NULL AND paid_at IS NOT NULL AND isfinite(amount)
), closings AS (
    SELECT day, (SELECT min(batch_no) FROM expenses WHERE paid_at >= days.day + INTERVAL 8 DAY) AS closed_by
    FROM (SELECT DISTINCT day FROM expenses) days
), booked AS (
    SELECT *, coalesce(batch_no > closed_by, false) AS is_late FROM expenses JOIN closings USING (day)
)
SELECT customer_id, day, count(*) FILTER (NOT is_late) AS payments, round(sum(if(is_late, 0, amount)), 2) AS total,
       count(*) FILTER (is_late) AS late_payments, round(sum(if(is_late, amount, 0)), 2) AS late_total,
       round(sum(sum(if(is_late, 0, amount))) OVER (PARTITION BY customer_id, date_trunc('month', day)), 2) AS month_total,
       closed_by IS NOT NULL AS is_closed
FROM booked
GROUP BY customer_id, day, closed_by
