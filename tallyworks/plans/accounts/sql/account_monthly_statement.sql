WITH ledger AS (
    SELECT * FROM bank_transactions QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
), flows AS (
    SELECT customer_id, last_day(booked_on) AS month_end,
           coalesce(CASE WHEN txn_type = 'deposit' THEN amount
                         WHEN txn_type IN ('purchase', 'withdrawal') THEN -amount END, 0) AS flow
    FROM ledger
    WHERE trim(customer_id, ' ') <> ''
), calendar AS (
    SELECT generate_series(date_trunc('month', min(month_end)), max(month_end), INTERVAL 1 MONTH) AS months
    FROM flows
), customer_months AS (
    SELECT customer_id, last_day(unnest((SELECT months FROM calendar))) AS month_end
    FROM (SELECT DISTINCT customer_id FROM flows)
)
SELECT customer_id, month_end,
       count(flow) AS transactions,
       coalesce(sum(flow), 0)::DECIMAL(22, 2) AS monthly_change,
       (sum(monthly_change) OVER (PARTITION BY customer_id ORDER BY month_end))::DECIMAL(22, 2) AS closing_balance
FROM customer_months
LEFT JOIN flows USING (customer_id, month_end)
GROUP BY customer_id, month_end
