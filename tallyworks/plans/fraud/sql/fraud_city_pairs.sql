WITH routes AS (
    SELECT sender_city, receiver_city,
           count(*) AS transactions,
           count(*) FILTER (is_fraud = 1) AS frauds,
           100 * frauds / transactions AS fraud_rate_pct,
           avg(amount) FILTER (is_fraud = 1) AS avg_fraud_amount
    FROM upi_transactions
    WHERE sender_city <> receiver_city
    GROUP BY sender_city, receiver_city
    HAVING count(*) >= 20
)
SELECT sender_city, receiver_city,
       (row_number() OVER (ORDER BY fraud_rate_pct DESC, sender_city, receiver_city))::INT AS place,
       transactions, frauds, fraud_rate_pct, avg_fraud_amount
FROM routes
QUALIFY place <= 20
