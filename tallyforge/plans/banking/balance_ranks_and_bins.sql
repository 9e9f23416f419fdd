WITH balances AS (
    SELECT DISTINCT customer_id, account_balance AS x FROM bank_customers WHERE isfinite(account_balance)
), ranked AS (
    SELECT *, row_number() OVER rising AS position, sum(x) OVER rising AS running_total,
           ntile(3) OVER rising AS chunk, count(*) OVER () AS n, min(x) OVER () AS lowest, max(x) OVER () AS highest,
           quantile_cont(x, [0.25, 0.5, 0.75]) OVER () AS q
    FROM balances
    WINDOW rising AS (ORDER BY x, customer_id)
)
SELECT customer_id, position, running_total, chunk::INT AS chunk,
       greatest(0, ceil(4 * (position - 1) / nullif(n - 1, 0)) - 1)::INT AS rank_bin,
       (q[1] < x)::INT + (q[2] < x)::INT + (q[3] < x)::INT AS quartile_bin,
       greatest(0, ceil(4 * (x - lowest) / nullif(highest - lowest, 0)) - 1)::INT AS width_bin
FROM ranked
