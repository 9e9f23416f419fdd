WITH payments AS (
    SELECT DISTINCT payment_id, customer_id, category, flight.flight_code AS flight_code, is_fraud,
           if(is_fraud IN (0, 1), (payment_id % 5 + 5) % 5, NULL)::INT AS fold
    FROM card_payments
), cells AS (
    SELECT payment_id, fold, is_fraud, unnest(['customer', 'category', 'flight']) AS kind,
           unnest([customer_id::VARCHAR, category, flight_code]) AS value
    FROM payments
), labelled AS (
    SELECT kind, value, fold, count(*) AS payments, sum(is_fraud) AS frauds FROM cells WHERE fold IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT own.fold, avg(other.is_fraud) AS share
    FROM (SELECT DISTINCT fold FROM payments) own LEFT JOIN payments other ON other.fold <> coalesce(own.fold, -1)
    GROUP BY ALL
), rates AS (
    SELECT payment_id, own.fold, own.kind,
           (coalesce(sum(frauds), 0) + 10 * any_value(share)) / (coalesce(sum(other.payments), 0) + 10) AS rate
    FROM cells own
    JOIN shares ON shares.fold IS NOT DISTINCT FROM own.fold
    LEFT JOIN labelled other
        ON other.kind = own.kind AND other.value IS NOT DISTINCT FROM own.value AND other.fold <> coalesce(own.fold, -1)
    GROUP BY ALL
)
SELECT payment_id, fold, max(rate) FILTER (kind = 'customer') AS customer_rate,
       max(rate) FILTER (kind = 'category') AS category_rate, max(rate) FILTER (kind = 'flight') AS flight_rate
FROM rates
GROUP BY ALL
