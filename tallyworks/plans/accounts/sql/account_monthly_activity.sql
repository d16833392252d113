WITH ledger AS (
    SELECT * FROM bank_transactions QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
), totals AS (
    SELECT date_trunc('month', booked_on)::DATE AS month_start,
           count(*) FILTER (txn_type = 'deposit') AS deposits,
           count(*) FILTER (txn_type = 'purchase') AS purchases,
           count(*) FILTER (txn_type = 'withdrawal') AS withdrawals,
           coalesce(sum(amount) FILTER (txn_type = 'deposit'), 0)::DECIMAL(22, 2) AS deposit_amount,
           coalesce(sum(amount) FILTER (txn_type = 'purchase'), 0)::DECIMAL(22, 2) AS purchase_amount,
           coalesce(sum(amount) FILTER (txn_type = 'withdrawal'), 0)::DECIMAL(22, 2) AS withdrawal_amount
    FROM ledger
    GROUP BY month_start
), depositors AS (
    SELECT date_trunc('month', booked_on)::DATE AS month_start,
           count(*) FILTER (txn_type = 'deposit') AS paid_in,
           count(*) FILTER (txn_type IN ('purchase', 'withdrawal')) AS paid_out,
           avg(amount) FILTER (txn_type = 'deposit') AS mean_deposit
    FROM ledger
    WHERE trim(customer_id, ' ') <> ''
    GROUP BY month_start, customer_id
    HAVING paid_in > 0
)
SELECT totals.*,
       count(paid_in) AS depositors,
       avg(paid_in) AS avg_deposit_count,
       avg(mean_deposit) AS avg_deposit_amount,
       count(*) FILTER (paid_in > 1 AND paid_out > 0) AS active_customers
FROM totals
LEFT JOIN depositors USING (month_start)
GROUP BY ALL
