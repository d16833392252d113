WITH labelled AS (
    SELECT unnest(['upi_app', 'transaction_type', 'device_type', 'time_of_day']) AS dimension,
           unnest([upi_app, transaction_type, device_type,
                   CASE WHEN hour(txn_time) <= 4 THEN 'Late Night'
                        WHEN hour(txn_time) <= 11 THEN 'Morning'
                        WHEN hour(txn_time) <= 16 THEN 'Afternoon'
                        WHEN hour(txn_time) <= 20 THEN 'Evening'
                        ELSE 'Night' END]) AS label,
           amount, is_fraud
    FROM upi_transactions
), segments AS (
    SELECT dimension, label,
           count(*) AS transactions,
           count(*) FILTER (is_fraud = 1) AS frauds,
           100 * frauds / transactions AS fraud_rate_pct,
           avg(amount) AS avg_amount,
           avg(amount) FILTER (is_fraud = 1) AS avg_fraud_amount,
           coalesce(sum(amount) FILTER (is_fraud = 1), 0)::DECIMAL(22, 2) AS fraud_amount
    FROM labelled
    GROUP BY dimension, label
)
SELECT *,
       100 * frauds / (SELECT nullif(count(*), 0) FROM upi_transactions WHERE is_fraud = 1) AS fraud_share_pct,
       fraud_rate_pct
           / (SELECT nullif(100 * count(*) FILTER (is_fraud = 1) / count(*), 0) FROM upi_transactions) AS lift,
       (rank() OVER (PARTITION BY dimension ORDER BY fraud_rate_pct DESC))::INT AS risk_rank
FROM segments
