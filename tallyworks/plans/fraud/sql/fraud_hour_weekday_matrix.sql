WITH week AS (
    SELECT unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR)) AS slot
)
SELECT isodow(slot)::INT AS weekday_no,
       hour(slot)::INT AS hour_of_day,
       dayname(slot) AS weekday_name,
       count(transaction_id) AS transactions,
       count(*) FILTER (is_fraud = 1) AS frauds,
       coalesce(100 * frauds / nullif(transactions, 0), 0) AS fraud_rate_pct
FROM week
LEFT JOIN upi_transactions ON isodow(txn_time) = isodow(slot) AND hour(txn_time) = hour(slot)
GROUP BY slot
