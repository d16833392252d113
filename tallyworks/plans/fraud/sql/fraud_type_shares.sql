SELECT fraud_type,
       count(*) AS frauds,
       sum(amount)::DECIMAL(22, 2) AS fraud_amount,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM upi_transactions
WHERE is_fraud = 1
GROUP BY fraud_type
