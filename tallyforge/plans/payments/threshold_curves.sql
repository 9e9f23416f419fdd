WITH scored AS (
    SELECT DISTINCT payment_id, v1, is_fraud FROM card_payments WHERE is_fraud IN (0, 1) AND isfinite(v1)
), rank_sum AS (
    SELECT sum(is_fraud) AS frauds, sum(1 - is_fraud) AS others, sum(is_fraud * middle_rank) AS fraud_ranks
    FROM (SELECT *, (rank() OVER (ORDER BY v1) + count(*) OVER (ORDER BY v1)) / 2 AS middle_rank FROM scored)
), steps AS (
    SELECT DISTINCT dense_rank() OVER falling AS step, v1 AS threshold, sum(is_fraud) OVER falling::BIGINT AS tp,
           sum(1 - is_fraud) OVER falling::BIGINT AS fp
    FROM scored
    WINDOW falling AS (ORDER BY v1 DESC)
)
SELECT steps.*, tp / nullif(frauds, 0) AS recall, fp / nullif(others, 0) AS fpr, tp / (tp + fp) AS precision,
       (fraud_ranks - frauds * (frauds + 1) / 2) / nullif(frauds * others, 0) AS auc
FROM steps, rank_sum
