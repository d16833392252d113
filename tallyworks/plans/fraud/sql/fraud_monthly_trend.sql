WITH months AS (
    SELECT strftime(txn_time, '%Y-%m') AS year_month,
           count(*) AS transactions,
           count(*) FILTER (is_fraud = 1) AS frauds,
           100 * frauds / transactions AS fraud_rate_pct
    FROM upi_transactions
    GROUP BY year_month
)
SELECT *,
       lag(fraud_rate_pct) OVER (ORDER BY year_month) AS prev_rate_pct,
       100 * (fraud_rate_pct - prev_rate_pct) / nullif(prev_rate_pct, 0) AS change_pct
FROM months
