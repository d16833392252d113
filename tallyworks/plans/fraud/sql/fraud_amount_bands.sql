SELECT CASE WHEN amount = 4999 THEN 'exactly 4999'
            WHEN amount = 9999 THEN 'exactly 9999'
            WHEN amount >= 4900 AND amount < 4999 THEN 'near 5000'
            WHEN amount >= 5001 AND amount < 5101 THEN 'over 5000'
            WHEN amount >= 9900 AND amount < 9999 THEN 'near 10000'
            WHEN amount >= 10001 AND amount < 10101 THEN 'over 10000'
            WHEN amount < 500 THEN 'micro'
            WHEN amount < 2001 THEN 'low'
            WHEN amount < 10001 THEN 'medium'
            WHEN amount < 25001 THEN 'high'
            ELSE 'very high' END AS amount_band,
       count(*) AS transactions,
       count(*) FILTER (is_fraud = 1) AS frauds,
       100 * frauds / transactions AS fraud_rate_pct,
       avg(amount) AS avg_amount
FROM upi_transactions
GROUP BY amount_band
