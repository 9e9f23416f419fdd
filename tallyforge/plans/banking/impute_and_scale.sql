WITH customers AS (
    SELECT DISTINCT customer_id, profession, if(isfinite(annual_income), annual_income, NULL) AS income,
           if(isfinite(account_balance), account_balance, NULL) AS balance
    FROM bank_customers
), commonest AS (
    SELECT profession FROM customers WHERE profession IS NOT NULL
    GROUP BY profession ORDER BY count(*) DESC, profession LIMIT 1
), filled AS (
    SELECT customer_id, income IS NULL AS was_filled, coalesce(income, avg(income) OVER ()) AS annual_income,
           coalesce(balance, quantile_cont(balance, 0.5) OVER ()) AS account_balance,
           coalesce(profession, (FROM commonest)) AS profession
    FROM customers
)
SELECT customer_id, annual_income, account_balance, profession,
       if(was_filled, 0, (annual_income - avg(annual_income) OVER ()) / stddev_pop(annual_income) OVER ()) AS income_z,
       (account_balance - min(account_balance) OVER ())
           / (max(account_balance) OVER () - min(account_balance) OVER ()) AS balance_minmax
FROM filled
