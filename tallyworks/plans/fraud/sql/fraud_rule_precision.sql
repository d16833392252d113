WITH screened AS (
    SELECT is_fraud,
           amount > 2000 AND hour(txn_time) IN (23, 0, 1, 2, 3, 4) AS late_large,
           is_new_receiver = 1 AND amount > 1000 AS new_large,
           is_new_receiver = 1 AND amount IN (4999, 9999) AS limit_dodge,
           transaction_status = 'Success' AND EXISTS (
               SELECT 1
               FROM upi_transactions f
               WHERE f.transaction_status = 'Failed'
                 AND f.sender_id = p.sender_id AND f.receiver_id = p.receiver_id
                 AND (f.txn_time, f.transaction_id) < (p.txn_time, p.transaction_id)
                 AND f.txn_time > p.txn_time - INTERVAL 300 SECONDS
           ) AS quick_retry,
           device_type = 'Feature Phone' AND is_new_receiver = 1 AND hour(txn_time) < 5 AS risky_device
    FROM upi_transactions p
), outcomes AS (
    UNPIVOT (SELECT *, late_large OR new_large OR limit_dodge OR quick_retry OR risky_device AS any_rule
             FROM screened)
    ON COLUMNS(* EXCLUDE (is_fraud)) INTO NAME rule_name VALUE hit
), rules AS (
    SELECT unnest(['late_large', 'new_large', 'limit_dodge', 'quick_retry', 'risky_device', 'any_rule'])
               AS rule_name
)
SELECT rule_name,
       count(*) FILTER (hit) AS hits,
       count(*) FILTER (hit AND is_fraud = 1) AS fraud_hits,
       100 * fraud_hits / nullif(hits, 0) AS precision_pct,
       100 * fraud_hits / (SELECT nullif(count(*), 0) FROM upi_transactions WHERE is_fraud = 1) AS recall_pct
FROM rules
LEFT JOIN outcomes USING (rule_name)
GROUP BY rule_name
