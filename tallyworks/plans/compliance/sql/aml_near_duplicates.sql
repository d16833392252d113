WITH ledger AS (
    SELECT * FROM bank_transactions QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
)
SELECT transaction_id, customer_id, booked_on, amount,
       count(*) OVER posting AS group_size,
       min(transaction_id) OVER posting AS kept_transaction_id,
       transaction_id <> kept_transaction_id AS is_surplus
FROM ledger
WHERE amount IS NOT NULL AND trim(customer_id, ' ') <> ''
WINDOW posting AS (PARTITION BY customer_id, booked_on, amount)
QUALIFY group_size > 1
