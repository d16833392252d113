WITH ledger AS (
    SELECT * FROM bank_transactions QUALIFY line_no = min(line_no) OVER (PARTITION BY transaction_id)
), flows AS (
    SELECT customer_id, booked_on,
           coalesce(CASE WHEN txn_type = 'deposit' THEN amount
                         WHEN txn_type IN ('purchase', 'withdrawal') THEN -amount END, 0) AS flow
    FROM ledger
    WHERE trim(customer_id, ' ') <> ''
), balances AS (
    SELECT customer_id, balance_date, sum(flow) FILTER (booked_on <= balance_date) AS balance
    FROM flows, (SELECT DISTINCT booked_on AS balance_date FROM flows)
    GROUP BY ALL
)
SELECT bank_region, balance_date,
       count(balance) AS accounts,
       count(*) FILTER (balance > 0) AS funded_accounts,
       coalesce(sum(balance) FILTER (balance > 0), 0)::DECIMAL(22, 2) AS storage_units
FROM balances
LEFT JOIN risk_profiles USING (customer_id)
GROUP BY ALL
