WITH ledger AS (
    SELECT * FROM bank_transactions QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
), paying_in AS (
    SELECT count(*) FILTER (txn_type = 'deposit') AS paid_in,
           count(*) FILTER (txn_type IN ('purchase', 'withdrawal')) AS paid_out,
           avg(amount) FILTER (txn_type = 'deposit') AS mean_deposit
    FROM ledger
    WHERE trim(customer_id, ' ') <> ''
    GROUP BY customer_id
    HAVING paid_in > 0
)
SELECT count(*) FILTER (txn_type = 'deposit') AS deposits,
       count(*) FILTER (txn_type = 'purchase') AS purchases,
       count(*) FILTER (txn_type = 'withdrawal') AS withdrawals,
       coalesce(sum(amount) FILTER (txn_type = 'deposit'), 0)::DECIMAL(22, 2) AS deposit_amount,
       coalesce(sum(amount) FILTER (txn_type = 'purchase'), 0)::DECIMAL(22, 2) AS purchase_amount,
       coalesce(sum(amount) FILTER (txn_type = 'withdrawal'), 0)::DECIMAL(22, 2) AS withdrawal_amount,
       (SELECT count(*) FROM paying_in) AS depositors,
       (SELECT avg(paid_in) FROM paying_in) AS avg_deposit_count,
       (SELECT avg(mean_deposit) FROM paying_in) AS avg_deposit_amount,
       (SELECT count(*) FROM paying_in WHERE paid_in > 1 AND paid_out > 0) AS active_customers
FROM ledger
