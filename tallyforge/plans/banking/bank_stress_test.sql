WITH accounts AS (
    SELECT DISTINCT customer_id, credit_score, tenure_years, num_transactions, missed_payments,
           if(isfinite(account_balance), account_balance, NULL) AS balance,
           if(isfinite(loan_amount), loan_amount, NULL) AS loan,
           if(isfinite(emi), emi, NULL) AS emi
    FROM bank_customers
), shocks (scenario, emi_factor, score_drop) AS (
    VALUES ('base', 1.0, 0), ('emi_up_10', 1.1, 0), ('score_down_20', 1.0, 20), ('score_down_50', 1.0, 50)
), shocked AS (
    SELECT * REPLACE (emi * emi_factor AS emi), credit_score - score_drop AS score,
           CASE WHEN score < 650 THEN 'high' WHEN score <= 750 THEN 'medium'
                WHEN score > 750 THEN 'low' ELSE 'unknown' END AS risk_segment
    FROM accounts, shocks
)
SELECT scenario, risk_segment, count(*) AS customers,
       count(*) FILTER (score > 700 AND tenure_years > 5 AND missed_payments = 0 AND balance > 200000) AS eligible,
       sum(emi) AS emi_total, sum(loan) AS loan_total, max(if(balance > 0, emi / balance, NULL)) AS max_exposure
FROM shocked
GROUP BY ALL
