WITH linked AS (
    SELECT transaction_status AS status, is_fraud,
           lead(transaction_status) OVER history AS next_status,
           lead(is_fraud) OVER history AS next_fraud,
           lead(txn_time) OVER history < txn_time + INTERVAL 300 SECONDS AS soon
    FROM upi_transactions
    WINDOW history AS (PARTITION BY sender_id ORDER BY txn_time, transaction_id)
)
SELECT CASE WHEN status = 'Failed' AND next_status = 'Success' AND soon THEN 'failed_then_success'
            WHEN status = 'Failed' AND next_fraud = 1 THEN 'failed_then_fraud'
            WHEN status = 'Success' AND is_fraud = 1 THEN 'direct_fraud'
            ELSE 'normal' END AS pattern,
       count(*) AS occurrences,
       count(*) FILTER (is_fraud = 1 OR next_fraud = 1) AS fraud_in_pattern,
       100 * count(*) FILTER (next_fraud = 1) / count(*) AS leads_to_fraud_pct
FROM linked
GROUP BY pattern
