WITH senders AS (
    SELECT count(*) AS paid, first(transaction_status ORDER BY txn_time, transaction_id) AS first_status
    FROM upi_transactions
    GROUP BY sender_id
)
SELECT if(first_status = 'Success', 'success', 'failure') AS first_outcome,
       count(*) AS users,
       count(*) FILTER (paid > 1) AS returning_users,
       100 * returning_users / users AS retention_pct
FROM senders
GROUP BY first_outcome
