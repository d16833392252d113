WITH firsts AS (
    SELECT *, lead(txn_time) OVER history AS returned_at
    FROM upi_transactions
    WINDOW history AS (PARTITION BY sender_id ORDER BY txn_time, transaction_id)
    QUALIFY row_number() OVER history = 1
), successes AS (
    SELECT sender_id, first(transaction_id ORDER BY txn_time, transaction_id) AS next_success_id
    FROM upi_transactions
    WHERE transaction_status = 'Success'
    GROUP BY sender_id
), planned AS (
    SELECT *, unnest(['retry_hint', 'cashback_offer']) AS nudge, txn_time + to_hours(unnest([24, 72])) AS due_at
    FROM firsts
    WHERE transaction_status <> 'Success'
)
SELECT sender_id, nudge, due_at, transaction_id AS failed_transaction_id, receiver_id, amount, next_success_id,
       if(nudge = 'cashback_offer' AND next_success_id IS NOT NULL, 5, 0) AS cashback
FROM planned
LEFT JOIN successes USING (sender_id)
WHERE due_at <= (SELECT max(txn_time) FROM upi_transactions) AND (returned_at IS NULL OR returned_at >= due_at)
