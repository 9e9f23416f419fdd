WITH accounts AS (
    SELECT DISTINCT customer_id, credit_score, tenure_years, num_transactions, missed_payments,
           if(isfinite(account_balance), account_balance, NULL) AS balance,
           if(isfinite(loan_amount), loan_amount, NULL) AS loan,
           if(isfinite(emi), emi, NULL) AS emi
    FROM bank_customers
), measured AS (
    SELECT *, quantile_cont(balance, [0.25, 0.75]) OVER () AS b, quantile_cont(loan, [0.25, 0.75]) OVER () AS l,
           avg(loan) OVER () + 2 * stddev_pop(loan) OVER () AS two_sigma
    FROM accounts
)
SELECT customer_id, balance NOT BETWEEN b[1] AND b[2] AS balance_outside_quartiles,
       loan > two_sigma AS loan_above_two_sigma,
       loan NOT BETWEEN l[1] - 1.5 * (l[2] - l[1]) AND l[2] + 1.5 * (l[2] - l[1]) AS loan_outside_fence
FROM measured
