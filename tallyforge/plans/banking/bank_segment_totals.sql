WITH accounts AS (
    SELECT DISTINCT customer_id, credit_score, tenure_years, num_transactions, missed_payments,
           if(isfinite(account_balance), account_balance, NULL) AS balance,
           if(isfinite(loan_amount), loan_amount, NULL) AS loan,
           if(isfinite(emi), emi, NULL) AS emi
    FROM bank_customers
), segmented AS (
    SELECT *,
           CASE WHEN credit_score < 650 THEN 'high' WHEN credit_score <= 750 THEN 'medium'
                WHEN credit_score > 750 THEN 'low' ELSE 'unknown' END AS risk_segment,
           CASE WHEN balance < 20000 THEN 'low' WHEN balance <= 60000 THEN 'medium'
                WHEN balance > 60000 THEN 'high' ELSE 'unknown' END AS value_segment
    FROM accounts
)
SELECT risk_segment, value_segment, count(*) AS customers,
       count(*) FILTER (loan > balance) AS over_leveraged,
       100 * count(*) FILTER (missed_payments > 0) / count(*) AS defaulter_pct,
       sum(loan) AS loan_total, avg(emi) AS mean_emi,
       first(customer_id ORDER BY loan DESC, customer_id) FILTER (loan IS NOT NULL) AS largest_borrower,
       100 * list_sum(max(emi, 3)) / nullif(sum(emi), 0) AS top3_emi_pct
FROM segmented
GROUP BY ALL
