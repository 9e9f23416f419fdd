WITH accounts AS (
    SELECT DISTINCT customer_id, credit_score, tenure_years, num_transactions, missed_payments,
           if(isfinite(account_balance), account_balance, NULL) AS balance,
           if(isfinite(loan_amount), loan_amount, NULL) AS loan,
           if(isfinite(emi), emi, NULL) AS emi
    FROM bank_customers
), valued AS (
    SELECT *, balance * tenure_years / 100 + 100 * num_transactions AS lifetime_value,
           CASE WHEN credit_score < 650 THEN 'high' WHEN credit_score <= 750 THEN 'medium'
                WHEN credit_score > 750 THEN 'low' ELSE 'unknown' END AS risk_segment,
           CASE WHEN balance < 20000 THEN 'low' WHEN balance <= 60000 THEN 'medium'
                WHEN balance > 60000 THEN 'high' ELSE 'unknown' END AS value_segment
    FROM accounts
)
SELECT customer_id, loan / nullif(balance, 0) AS loan_to_balance, emi / nullif(balance, 0) AS emi_to_balance,
       risk_segment, value_segment,
       (credit_score > 700 AND tenure_years > 5 AND missed_payments = 0 AND balance > 200000) IS TRUE AS eligible,
       (balance > 500000 AND credit_score > 750) IS TRUE AS premium,
       (balance > 50000 AND missed_payments > 4) IS TRUE AS retention_target,
       lifetime_value,
       CASE WHEN round(lifetime_value, 4) > round(quantile_cont(lifetime_value, 0.8) OVER (), 4) THEN 'high'
            WHEN round(lifetime_value, 4) < round(quantile_cont(lifetime_value, 0.2) OVER (), 4) THEN 'low'
            WHEN lifetime_value IS NOT NULL THEN 'middle' END AS value_tail
FROM valued
