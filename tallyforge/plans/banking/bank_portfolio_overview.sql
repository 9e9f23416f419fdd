WITH accounts AS (
    SELECT DISTINCT customer_id, credit_score, missed_payments,
           if(isfinite(account_balance), account_balance, NULL) AS balance,
           if(isfinite(loan_amount), loan_amount, NULL) AS loan
    FROM bank_customers
)
SELECT count(*) AS customers, avg(balance) AS mean_balance, var_pop(balance) AS balance_variance,
       count(*) FILTER (balance > (SELECT avg(balance) FROM accounts)) AS above_mean_balance,
       first(customer_id ORDER BY balance DESC NULLS LAST, customer_id) AS richest_customer,
       max(balance, 2)[2] AS second_highest_balance,
       first(customer_id ORDER BY credit_score NULLS LAST, customer_id) AS lowest_score_customer,
       avg(credit_score) FILTER (missed_payments > 0) AS mean_score_in_arrears,
       (SELECT list_cosine_similarity(list(balance), list(loan))
        FROM accounts WHERE balance + loan IS NOT NULL) AS balance_loan_cosine
FROM accounts
