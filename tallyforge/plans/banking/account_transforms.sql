WITH accounts AS (
    SELECT DISTINCT customer_id, if(isfinite(account_balance), account_balance, NULL) AS x, credit_score,
        num_transactions AS n, profession
    FROM bank_customers
), running AS (
    SELECT *, row_number() OVER so_far AS place,
        count(*) FILTER (n = 0) OVER so_far > 0 AS is_zero,
        1 - 2 * (count(*) FILTER (n < 0) OVER so_far % 2) AS direction,
        coalesce(sum(log10(abs(nullif(n, 0)::DOUBLE))) OVER so_far, 0) AS magnitude
    FROM accounts
    WINDOW so_far AS (ORDER BY customer_id)
)
SELECT customer_id, abs(x) AS balance_abs, sqrt(if(x >= 0, x, NULL)) AS balance_sqrt,
    ln(if(x > 0, x, NULL)) AS balance_ln,
    x / nullif(max(x) OVER (), 0) AS balance_of_max,
    credit_score::BIGINT * credit_score AS score_squared,
    exp(if(n BETWEEN -700 AND 709, n, NULL)) AS transactions_exp,
    if(profession = '', 0, list_sum([unicode(sign) FOR sign IN string_split(profession, '')]) % 10)::INT
        AS profession_bucket,
    CASE WHEN is_zero THEN 0 WHEN magnitude < 308.2547 THEN round(direction * pow(10, magnitude)) END
        AS running_product,
    if(is_zero, NULL, magnitude) AS product_log10,
    (1 + (place > 3)::INT + (place > 7)::INT) AS chunk
FROM running
