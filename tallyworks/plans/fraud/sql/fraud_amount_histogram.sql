SELECT floor(amount / 500)::BIGINT * 500 AS amount_from,
       floor(amount / 500)::BIGINT * 500 + 500 AS amount_to,
       count(*) AS transactions,
       count(*) FILTER (is_fraud = 1) AS frauds,
       100 * frauds / transactions AS fraud_rate_pct
FROM upi_transactions
GROUP BY amount_from, amount_to
