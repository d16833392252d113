SELECT count(*) AS transactions,
       min(txn_time)::DATE AS first_date,
       max(txn_time)::DATE AS last_date,
       count(*) FILTER (is_fraud = 1) AS frauds,
       100 * frauds / nullif(transactions, 0) AS fraud_rate_pct,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
       coalesce(sum(amount) FILTER (is_fraud = 1), 0)::DECIMAL(22, 2) AS fraud_amount
FROM upi_transactions
