SELECT transaction_id, sender_id, receiver_id, txn_time, amount
FROM upi_transactions p
WHERE transaction_status = 'Success' AND EXISTS (
    SELECT 1
    FROM upi_transactions f
    WHERE f.transaction_status = 'Failed'
      AND f.sender_id = p.sender_id AND f.receiver_id = p.receiver_id
      AND (f.txn_time, f.transaction_id) < (p.txn_time, p.transaction_id)
      AND f.txn_time > p.txn_time - INTERVAL 300 SECONDS
)
