WITH measures AS (
    SELECT account_balance, credit_score, loan_amount, emi, age, tenure_years, num_transactions, missed_payments
    FROM bank_customers
), cells AS (
    SELECT column_name, cell, if(isfinite(cell), cell, NULL) AS x
    FROM (SELECT COLUMNS(*)::DOUBLE FROM measures) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) FILTER (cell IS NULL) AS null_count, count(*) FILTER (isnan(cell)) AS nan_count,
       count(*) FILTER (isinf(cell)) AS infinite_count, count(x) AS finite_count,
       count(*) FILTER (x < 0) AS negative_count, count(DISTINCT x) AS distinct_count,
       sum(x) AS total, avg(x) AS mean, stddev_samp(x) AS std_sample, stddev_pop(x) AS std_population,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum,
       (SELECT count(*) FROM bank_customers)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_customers)) AS duplicate_rows
FROM cells
GROUP BY column_name
