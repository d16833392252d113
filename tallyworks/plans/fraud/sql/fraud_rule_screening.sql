WITH screened AS (
    SELECT transaction_id, sender_id, txn_time, amount,
           amount > 2000 AND hour(txn_time) IN (23, 0, 1, 2, 3, 4) AS late_large,
           (is_new_receiver = 1 AND amount > 1000) IS TRUE AS new_large,
           (is_new_receiver = 1 AND amount IN (4999, 9999)) IS TRUE AS limit_dodge,
           transaction_status = 'Success' AND EXISTS (
               SELECT 1
               FROM upi_transactions f
               WHERE f.transaction_status = 'Failed'
                 AND f.sender_id = p.sender_id AND f.receiver_id = p.receiver_id
                 AND (f.txn_time, f.transaction_id) < (p.txn_time, p.transaction_id)
                 AND f.txn_time > p.txn_time - INTERVAL 300 SECONDS
           ) AS quick_retry,
           (device_type = 'Feature Phone' AND is_new_receiver = 1 AND hour(txn_time) < 5) IS TRUE AS risky_device
    FROM upi_transactions p
)
SELECT *, late_large::INT + new_large::INT + limit_dodge::INT + quick_retry::INT + risky_device::INT AS rules_hit
FROM screened
WHERE rules_hit > 0
