SELECT txn_time::DATE AS txn_date,
       count(*) AS transactions,
       count(*) FILTER (is_fraud = 1) AS frauds,
       coalesce(sum(amount) FILTER (is_fraud = 1), 0)::DECIMAL(22, 2) AS fraud_amount,
       100 * frauds / transactions AS fraud_rate_pct
FROM upi_transactions
GROUP BY txn_date
