WITH measures AS (
    SELECT DISTINCT customer_id,
           account_balance, credit_score, loan_amount, emi, age, tenure_years, num_transactions, missed_payments
    FROM bank_customers
), cells AS (
    SELECT customer_id, name, x::DOUBLE AS x
    FROM measures UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE (customer_id))))
    WHERE isfinite(x)
), relations AS (
    SELECT f.name AS feature, t.name AS target, count(*) AS pairs, corr(t.x, f.x) AS correlation,
           covar_samp(t.x, f.x) AS covariance, regr_slope(t.x, f.x) AS slope,
           regr_intercept(t.x, f.x) AS intercept, sum(t.x * f.x) AS dot_product
    FROM cells f JOIN cells t ON f.customer_id = t.customer_id AND f.name <> t.name
    GROUP BY ALL
)
SELECT *,
       CASE WHEN abs(correlation) >= 0.7 THEN 'strong' WHEN abs(correlation) >= 0.5 THEN 'normal'
            WHEN correlation IS NOT NULL THEN 'weak' END AS strength,
       row_number() OVER (PARTITION BY target ORDER BY abs(correlation) DESC NULLS LAST, feature)::INT AS feature_rank
FROM relations
