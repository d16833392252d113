WITH days AS (
    SELECT txn_time::DATE AS txn_date, count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS frauds
    FROM upi_transactions
    GROUP BY txn_date
)
SELECT *,
       100 * frauds / transactions AS daily_rate_pct,
       (sum(transactions) OVER dates)::BIGINT AS rolling_transactions,
       (sum(frauds) OVER dates)::BIGINT AS rolling_frauds,
       100 * rolling_frauds / rolling_transactions AS rolling_rate_pct,
       100 * sum(frauds) OVER calendar / sum(transactions) OVER calendar AS calendar_rate_pct
FROM days
WINDOW dates AS (ORDER BY txn_date ROWS 6 PRECEDING),
       calendar AS (ORDER BY txn_date RANGE INTERVAL 6 DAYS PRECEDING)
