WITH receivers AS (
    SELECT if(is_new_receiver = 1, 'New Receiver', 'Known Receiver') AS receiver_type,
           count(*) AS transactions,
           count(*) FILTER (is_fraud = 1) AS frauds,
           100 * frauds / transactions AS fraud_rate_pct,
           frauds / nullif(transactions - frauds, 0) AS odds
    FROM upi_transactions
    WHERE is_new_receiver IN (0, 1)
    GROUP BY receiver_type
)
SELECT * EXCLUDE (odds),
       fraud_rate_pct / nullif(min(fraud_rate_pct) OVER (), 0) AS relative_risk,
       odds / nullif(min(odds) OVER (), 0) AS odds_ratio
FROM receivers
