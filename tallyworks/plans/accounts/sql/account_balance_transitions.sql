WITH ledger AS (
    SELECT * FROM bank_transactions QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
), flows AS (
    SELECT customer_id, last_day(booked_on) AS month_end,
           coalesce(CASE WHEN txn_type = 'deposit' THEN amount
                         WHEN txn_type IN ('purchase', 'withdrawal') THEN -amount END, 0) AS flow
    FROM ledger
    WHERE trim(customer_id, ' ') <> ''
), aged AS (
    SELECT *, date_diff('month', min(month_end) OVER (PARTITION BY customer_id), month_end) AS months_in
    FROM flows
), balances AS (
    SELECT sum(flow) FILTER (months_in = 0) AS opening, sum(flow) FILTER (months_in <= 1) AS later
    FROM aged
    GROUP BY customer_id
)
SELECT count(*) AS customers,
       100 * avg((opening < 0)::INT) AS negative_first_pct,
       100 * avg((opening > 0)::INT) AS positive_first_pct,
       100 * avg((opening > 0 AND later > 1.05 * opening)::INT) AS grew_pct,
       100 * avg((opening > 0 AND later < 0.95 * opening)::INT) AS shrank_pct,
       100 * avg((opening > 0 AND later < 0)::INT) AS turned_negative_pct
FROM balances
